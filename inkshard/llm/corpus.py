"""Corpora as tables of chunks, and exchanges of packed keys between them.

Operators that compare every position of a corpus with every other one would
shuffle a row per word or byte. Instead a corpus is stored once as *chunks*:
rows that hold about two megabytes of documents as one compressed Arrow batch, with
all columns. Tasks compute keys for the positions of a chunk with NumPy and send
them to buckets as packed arrays; a bucket compares the keys it receives and
answers each chunk with the positions it found. Chunks have ids of their own, so
null or repeated document ids need no special care.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from inkshard.session import job_dir

CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
# While a table is stored, Spark deletes shuffle files that nothing needs any more and
# hands chunks to Python a few at a time.
SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
PARTS = "chunk long, part binary"
BUCKETED = "bucket int, chunk long, part binary"


class Workspace:
    """Intermediate tables of one run, in the folder that all executors share.

    A stored table cuts the lineage, so that a lost executor costs only the work
    since the last table, and lets Spark delete the shuffle files behind it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.base = job_dir(spark, "llm", fresh=True)

    def store(self, name: str, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write a table and read it back. With ``bucket_by`` its rows lie in
        buckets of that column, and joins on it need not shuffle them."""
        writer = df.write.option("compression", "zstd")
        table = f"{self.base.rpartition('/')[2]}_{name}".replace("-", "_")
        before = {key: self.spark.conf.get(key, None) for key in SETTINGS}
        for key, value in SETTINGS.items():
            self.spark.conf.set(key, value)
        try:
            if bucket_by:
                count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                writer.bucketBy(count, bucket_by).option("path", f"{self.base}/{name}").saveAsTable(table)
            else:
                writer.parquet(f"{self.base}/{name}")
        finally:
            for key, value in before.items():
                self.spark.conf.unset(key) if value is None else self.spark.conf.set(key, value)
        return self.spark.table(table) if bucket_by else self.spark.read.schema(df.schema).parquet(f"{self.base}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this run stored and that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.base}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column on end, and where each row's begin and
    end (one offset more than rows). Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes; a
    longer text is a run of its own."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes) - 1) // limit
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def pack(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``docs`` as chunks (chunk, body): each holds consecutive rows of one
    partition with about ``chunk_bytes`` of text. Chunk ids follow the order of
    partitions and of the rows in them."""

    def run(batches):
        from pyspark import TaskContext

        first, seq, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def chunk():
            whole = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, whole.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(whole)
            return pa.RecordBatch.from_pydict({
                "chunk": pa.array([first + seq], pa.int64()),
                "body": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            for part in slices(batch, text, chunk_bytes):
                held.append(part)
                size += part.column(text).nbytes
                if size >= chunk_bytes:
                    yield chunk()
                    seq, held, size = seq + 1, [], 0
        if held:
            yield chunk()

    return docs.mapInArrow(run, "chunk long, body binary")


def unpack(body: bytes) -> pa.RecordBatch:
    table = pa.ipc.open_stream(body).read_all().combine_chunks()
    return table.to_batches()[0] if table.num_rows else pa.RecordBatch.from_pylist([], table.schema)


def bucket_count(spark: SparkSession, docs: DataFrame, text: str = "text") -> int:
    """Buckets for keys of every position of ``docs``: as many as Spark shuffles
    into, and more where one would get the keys of over 16 MB of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)


def scatter(chunk: int, keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (bucket, chunk, part) that send columns of equal length to buckets by
    the upper half of ``keys``; a part holds its columns one after the other."""
    if not len(keys):
        return
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    used, start = np.unique(bucket[order], return_index=True)
    cuts = [*start, len(order)]
    columns = [c[order] for c in columns]
    parts = [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(cuts, cuts[1:])]
    yield pa.RecordBatch.from_pydict({
        "bucket": pa.array(used, pa.int32()),
        "chunk": pa.array(np.full(len(used), chunk), pa.int64()),
        "part": pa.array(parts, pa.binary())})


def unpack_columns(part: bytes, *dtypes) -> list[np.ndarray]:
    """The columns of a part that ``scatter`` or ``answer`` packed."""
    n, at, out = len(part) // sum(np.dtype(t).itemsize for t in dtypes), 0, []
    for t in dtypes:
        out.append(np.frombuffer(part, t, n, at))
        at += n * np.dtype(t).itemsize
    return out


def answer(chunks: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (chunk, part) that return columns to the chunks they are about."""
    order = np.argsort(chunks, kind="stable")
    used, start = np.unique(chunks[order], return_index=True)
    cuts = [*start, len(order)]
    columns = [c[order] for c in columns]
    for i, c in enumerate(used):
        part = b"".join(x[cuts[i]:cuts[i + 1]].tobytes() for x in columns)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([c], pa.int64()), "part": pa.array([part], pa.binary())})


def exchange(sent: DataFrame, buckets: int, dtypes: tuple,
             compare: Callable[..., Iterator[pa.RecordBatch]], schema: str = PARTS) -> DataFrame:
    """Give each bucket's columns to ``compare(chunks, *columns)``, which yields
    the answers. Columns come in the order of chunks and of positions in them."""

    def run(batches):
        rows = [(c, p) for b in batches for c, p in zip(b.column("chunk").to_pylist(), b.column("part").to_pylist())]
        if not rows:
            return
        rows.sort(key=lambda r: r[0])
        columns = [unpack_columns(p, *dtypes) for _, p in rows]
        chunks = np.repeat(np.array([c for c, _ in rows], np.int64), [len(c[0]) for c in columns])
        del rows
        yield from compare(chunks, *(np.concatenate(c) for c in zip(*columns)))

    return sent.repartitionById(buckets, F.col("bucket")).mapInArrow(run, schema)


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Chunks with the answers they got, as an array of parts (chunk, body, parts).
    A chunk gets at most one part a bucket, on positions of its own rows."""
    per_chunk = answers.groupBy("chunk").agg(F.collect_list("part").alias("parts"))
    return chunks.join(per_chunk, "chunk", "left")


def each_chunk(chunks: DataFrame, work: Callable[..., Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """Run ``work`` on every chunk, one at a time: on its id, its rows and, after
    ``with_answers``, the list of parts. Lists in further columns follow."""
    told = [c for c in chunks.columns if c not in ("chunk", "body")]

    def run(batches):
        for b in batches:
            for i in range(b.num_rows):
                lists = [b.column(c)[i].as_py() or [] for c in told]
                yield from work(b.column("chunk")[i].as_py(), unpack(b.column("body")[i].as_buffer()), *lists)

    return chunks.mapInArrow(run, schema)


def extended(docs: DataFrame, *fields: StructField) -> StructType:
    """The schema of ``docs`` with more columns at its end; a column of the same
    name gives way."""
    new = {f.name.lower() for f in fields}
    return StructType([f for f in docs.schema if f.name.lower() not in new] + list(fields))


def extend(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """A batch as ``extended`` describes it."""
    new = {c.lower() for c in columns}
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n.lower() not in new}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], names=[*kept, *columns])
