"""IDX as a sink.

An IDX file is a count followed by records in order, so it cannot be appended
to by many writers. Records are therefore written in parallel as part files,
one contiguous id range per part (each either a complete IDX file or a bare
payload), into a staging folder that is published only after every part
succeeded. A single-file output is then assembled by one streaming task per
file, which copies the parts in id order behind the header and hashes the bytes
as they pass, holding one buffer at a time.
"""

from __future__ import annotations

import hashlib
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions.arrays import binary_matrix
from inkshard.functions.columns import IMAGES_MAGIC, LABELS_MAGIC
from pyarrow import fs as pafs

from inkshard.session import filesystem

# Records per part file; bounds the memory of one writing task.
RECORDS_PER_PART = 1 << 16
COPY_BUFFER = 1 << 22


def header(kind: str, n: int, height: int = 0, width: int = 0) -> bytes:
    if kind == "images":
        return struct.pack(">IIII", IMAGES_MAGIC, n, height, width)
    return struct.pack(">II", LABELS_MAGIC, n)


PART_RESULT = T.StructType([
    T.StructField("group", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("content_md5", T.StringType()),
    T.StructField("file", T.StringType()),
])


def write_bytes(uri: str, chunks) -> tuple[int, str]:
    """Write a file and return its length and MD5. It appears under its name only when
    complete, and a repeated or parallel attempt of the same task changes nothing."""
    fs, path = filesystem(uri)
    md5 = hashlib.md5()
    size = 0
    unfinished = unfinished_beside(fs, path)
    with fs.open_output_stream(unfinished) as out:
        for chunk in chunks:
            out.write(chunk)
            md5.update(chunk)
            size += len(chunk)
    finish(fs, unfinished, path)
    return size, md5.hexdigest()


def unfinished_beside(fs, path: str) -> str:
    """A new name in the folder of ``path``, which readers of the folder skip."""
    folder = path.rsplit("/", 1)[0]
    fs.create_dir(folder, recursive=True)
    return f"{folder}/_{uuid.uuid4().hex}"


def finish(fs, unfinished: str, path: str) -> None:
    """Give a complete file its name, unless another attempt has written it already."""
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        fs.move(unfinished, path)
    else:
        fs.delete_file(unfinished)


def _part_writer(staging: str, complete: bool, with_labels: bool, per_part: int):
    def run(batches):
        rows = {k: [] for k in PART_RESULT.names}
        current, buf_px, buf_lb, dims = None, [], [], (0, 0)

        def flush():
            if current is None:
                return
            group, part = current
            first = part * per_part
            count = sum(len(b) for b in buf_lb) if with_labels else sum(b.shape[0] for b in buf_px)
            pix = np.concatenate(buf_px) if buf_px else np.zeros((0, 0), np.uint8)
            outs = [("images", pix.tobytes(), header("images", count, *dims))]
            if with_labels:
                outs.append(("labels", np.concatenate(buf_lb).astype(np.uint8).tobytes(), header("labels", count)))
            for kind, payload, head in outs:
                uri = f"{staging}/{group}/{kind}/part-{first:015d}"
                chunks = [head, payload] if complete else [payload]
                size, digest = write_bytes(uri, chunks)
                for k, v in zip(PART_RESULT.names, (group, kind, first, count, size, digest, uri)):
                    rows[k].append(v)

        for batch in batches:
            if batch.num_rows == 0:
                continue
            groups = np.asarray(batch.column("group").to_pylist(), dtype=object)
            parts = batch.column("part").to_numpy()
            heights = batch.column("height").to_numpy()
            widths = batch.column("width").to_numpy()
            pix = batch.column("pixels")
            labels = batch.column("label").to_numpy() if with_labels else None
            cuts = np.flatnonzero((groups[1:] != groups[:-1]) | (parts[1:] != parts[:-1])) + 1
            for start, i in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows]):
                key = (groups[start], int(parts[start]))
                if key != current:
                    flush()
                    current, buf_px, buf_lb = key, [], []
                    dims = (int(heights[start]), int(widths[start]))
                buf_px.append(binary_matrix(pix.slice(start, i - start)))  # sizes differ between groups
                if with_labels:
                    buf_lb.append(labels[start:i])
        flush()
        if rows["group"]:
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("group", pa.string()), ("kind", pa.string()), ("first_id", pa.int64()), ("n", pa.int64()),
                ("length", pa.int64()), ("content_md5", pa.string()), ("file", pa.string()),
            ]))

    return run


def write_parts(records: DataFrame, out_dir: str, complete: bool = True,
                per_part: int = RECORDS_PER_PART) -> tuple[DataFrame, str]:
    """Write records (``group``, dense ``sample_id`` per group, ``height``,
    ``width``, ``pixels`` and optionally ``label``) as one file per group, kind
    and id range [j*R, (j+1)*R), in parallel, under a fresh staging folder.

    Returns the part table (group, kind, first_id, n, length, content_md5,
    file) as a stored DataFrame and the staging folder."""
    spark = records.sparkSession
    with_labels = "label" in records.columns
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex[:12]}"
    cols = ["group", "sample_id", "height", "width", "pixels"] + (["label"] if with_labels else [])
    num = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parted = (
        records.select(*cols)
        .withColumn("part", F.floor(F.col("sample_id") / F.lit(per_part)).cast("long"))
        .repartitionByRange(num, "group", "part")
        .sortWithinPartitions("group", "part", "sample_id")
    )
    result = parted.mapInArrow(_part_writer(staging, complete, with_labels, per_part), PART_RESULT)
    table = f"{staging}/_parts"
    result.write.parquet(table)
    return spark.read.parquet(table), staging


CONCAT_RESULT = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content_md5", T.StringType()),
])


def _concat_writer(batches):
    for batch in batches:
        out = {"target": [], "length": [], "content_md5": []}
        for row in batch.to_pylist():
            def chunks(row=row):
                yield row["head"]
                for src in row["sources"] or []:
                    fs, path = filesystem(src)
                    with fs.open_input_stream(path) as f:
                        while True:
                            b = f.read(COPY_BUFFER)
                            if not b:
                                break
                            yield b

            size, digest = write_bytes(row["target"], chunks())
            out["target"].append(row["target"])
            out["length"].append(size)
            out["content_md5"].append(digest)
        if out["target"]:
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("target", pa.string()), ("length", pa.int64()), ("content_md5", pa.string())
            ]))


def ensure_absent(targets) -> None:
    """Refuse to write over files that exist before a job starts; output never
    replaces earlier data."""
    for target in targets:
        fs, path = filesystem(target)
        if fs.get_file_info(path).type != pafs.FileType.NotFound:
            raise FileExistsError(f"{target} already exists")


def concat_files(spark: SparkSession, plan: list[tuple[str, bytes, list[str]]]) -> DataFrame:
    """Assemble files: each plan entry is (target uri, header bytes, source
    files in order). One task per target streams the sources; the result rows
    give each target's length and MD5."""
    ensure_absent(t for t, _, _ in plan)
    df = spark.createDataFrame(plan, "target string, head binary, sources array<string>")
    return df.repartition(max(1, len(plan))).mapInArrow(_concat_writer, CONCAT_RESULT)


def concat_plan(plan: DataFrame, targets: list[str]) -> DataFrame:
    """Assemble files from a plan table of (target, head, sources), one task
    per target."""
    ensure_absent(targets)
    return plan.repartition(max(1, len(targets)), "target").mapInArrow(_concat_writer, CONCAT_RESULT)


MERGED = "target string, place long, n_bytes long, content_md5 string"


def _merged_writer(batches):
    """Write the files whose pieces come in order. A piece's bytes are hashed as they go
    into the file."""
    target, out = None, None
    for batch in batches:
        rows = []
        for target_of, head, place, content, skip in zip(*(batch.column(c) for c in ("target", "head", "place", "content", "skip"))):
            if target_of.as_py() != target:
                if out is not None:
                    out.close()
                    finish(fs, unfinished, path)
                target = target_of.as_py()
                fs, path = filesystem(target)
                unfinished = unfinished_beside(fs, path)
                out = fs.open_output_stream(unfinished)
                out.write(head.as_py())
            payload = content.as_buffer()[skip.as_py():]
            out.write(payload)
            rows.append((target, place.as_py(), len(payload), hashlib.md5(payload).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["target", "place", "n_bytes", "content_md5"])
    if out is not None:
        out.close()
        finish(fs, unfinished, path)


def merge_files(pieces: DataFrame, targets: int) -> DataFrame:
    """Write files from pieces (target, head, place, content, skip): each file is its
    head and then its pieces' content without their first ``skip`` bytes, in the order
    of ``place``. One task writes a file while its pieces stream through, sorted on disk
    if need be. Returns each piece's length and MD5 as it stands in the file."""
    return pieces.repartition(max(1, targets), "target").sortWithinPartitions("target", "place").mapInArrow(_merged_writer, MERGED)


def publish(staging: str, final: str) -> None:
    """Move a completed staging folder to its final name, which must not exist
    yet, so readers see either no parts or all of them."""
    fs, src = filesystem(staging)
    _, dst = filesystem(final)
    from pyarrow import fs as pafs

    if fs.get_file_info(dst).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{final} already exists")
    fs.create_dir(dst.rsplit("/", 1)[0], recursive=True)
    fs.move(src, dst)


def remove_staging(staging: str) -> None:
    """Delete a staging folder this run created, once its parts are copied."""
    fs, path = filesystem(staging)
    fs.delete_dir(path)


REPLICA_RESULT = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content_md5", T.StringType()),
])


def _replica_writer(batches):
    for batch in batches:
        out = {"target": [], "length": [], "content_md5": []}
        for i in range(batch.num_rows):
            target = batch.column("target")[i].as_py()
            buf = batch.column("content")[i].as_buffer()
            head_len = batch.column("header_len")[i].as_py()
            copies = batch.column("copies")[i].as_py()
            head = batch.column("head")[i].as_py()
            payload = memoryview(buf)[head_len:]

            def chunks():
                yield head
                for _ in range(copies):
                    yield payload

            size, digest = write_bytes(target, chunks())
            out["target"].append(target)
            out["length"].append(size)
            out["content_md5"].append(digest)
        if out["target"]:
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("target", pa.string()), ("length", pa.int64()), ("content_md5", pa.string())
            ]))


def replicate_files(files: DataFrame) -> DataFrame:
    """Rows of (target, content, header_len, copies, head): write ``head``
    followed by the content's payload repeated ``copies`` times, one task per
    file, streaming; returns (target, length, content_md5)."""
    return files.mapInArrow(_replica_writer, REPLICA_RESULT)
