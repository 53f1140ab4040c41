"""``spark.read.format("idx")``: IDX files on any file system as a splittable
source.

A listing table holds whole files in one value each; files on disk or HDFS can
instead be split. The reader plans one input partition per contiguous record
range of each file (``records_per_partition`` records), so a single large file
is read by many tasks, each seeking to its own range as a trainer task reads its
shard. Only the 16-byte headers are read while planning. Record bytes are
returned unchanged, as Arrow batches.

Options:

* ``path``: one path, a comma-separated list, or a glob.
* ``kind``: ``images`` (default), ``labels`` or ``pairs``; selects the schema, and
  files whose magic does not match are rejected with an error naming the file. For
  pairs, ``path`` names image files and each record comes with its label from the file
  whose name has ``labels-idx1`` for ``images-idx3``.
* ``mode``: ``records`` (default) or ``headers`` (one row per file: path, magic,
  n, height, width, read from the first 16 bytes only).
* ``start`` / ``end``: keep only record ids in [start, end).
* ``records_per_partition``: records per input partition (default 65536).
* ``shards``: instead, cut each file into this many equal partitions, and leave out
  the remainder.

``df.write.format("idx").mode("append").save(folder)`` writes a new folder of part
files, each a complete IDX file for consecutive ids. ``df`` has sample_id with height,
width and pixels, or with label, or with all four for pairs of files. Tasks write under
temporary names outside the folder, which appears when all of them have succeeded, so
failed and repeated tasks leave nothing in it. Ids within a partition must ascend.
``records_per_file`` (default 16384) bounds a part. When parts are read, ids go on from
the number in their name.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from inkshard.functions.arrays import binary_matrix
from inkshard.functions.columns import IMAGES_HEADER, IMAGES_MAGIC, LABELS_HEADER, LABELS_MAGIC
from inkshard.session import filesystem

IMAGE_SCHEMA = "path string, sample_id long, height int, width int, pixels binary"
LABEL_SCHEMA = "path string, sample_id long, label int"
PAIR_SCHEMA = "path string, sample_id long, height int, width int, pixels binary, label int"
HEADER_SCHEMA = "path string, magic long, n long, height int, width int"
READ_RECORDS = 8192


class RecordRange(InputPartition):
    def __init__(self, path: str, start: int, end: int, height: int, width: int):
        self.path, self.start, self.end, self.height, self.width = path, start, end, height, width


class FileGroup(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _fs(path: str):
    return filesystem(path)


def _expand(spec: str) -> list[str]:
    out = []
    for item in [p.strip() for p in spec.split(",") if p.strip()]:
        if any(ch in item for ch in "*?["):
            import fnmatch

            fs, local = _fs(item)
            base = local.rsplit("/", 1)[0]
            prefix = item[: len(item) - len(local)] if item.endswith(local) else ""
            for info in fs.get_file_info(pafs.FileSelector(base)):
                if info.type == pafs.FileType.File and fnmatch.fnmatch(info.path, local):
                    out.append(prefix + info.path)
        else:
            out.append(item)
    return sorted(out)


def read_header(path: str) -> tuple[int, int, int, int]:
    """(magic, n, height, width) of one file; height and width are 0 for
    label files. Raises ValueError naming the file when the header is short."""
    fs, local = _fs(path)
    with fs.open_input_file(local) as f:
        head = f.read(IMAGES_HEADER)
        size = f.size()
    if len(head) < LABELS_HEADER:
        raise ValueError(f"{path}: short_header")
    magic, n = int.from_bytes(head[0:4], "big"), int.from_bytes(head[4:8], "big")
    if magic == IMAGES_MAGIC:
        if len(head) < IMAGES_HEADER:
            raise ValueError(f"{path}: short_header")
        h, w = int.from_bytes(head[8:12], "big"), int.from_bytes(head[12:16], "big")
        if size != IMAGES_HEADER + n * h * w:
            raise ValueError(f"{path}: bad_length")
        return magic, n, h, w
    if magic == LABELS_MAGIC:
        if size != LABELS_HEADER + n:
            raise ValueError(f"{path}: bad_length")
        return magic, n, 0, 0
    raise ValueError(f"{path}: bad_magic")


class IdxDataSource(DataSource):
    """IDX image or label files as a table (see the module documentation)."""

    @classmethod
    def name(cls) -> str:
        return "idx"

    def schema(self) -> str:
        if self.options.get("mode", "records") == "headers":
            return HEADER_SCHEMA
        return {"images": IMAGE_SCHEMA, "labels": LABEL_SCHEMA, "pairs": PAIR_SCHEMA}[self.options.get("kind", "images")]

    def reader(self, schema) -> DataSourceReader:
        return IdxReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("IDX folders are never overwritten; append to a new one")
        return IdxWriter(dict(self.options), schema.names)


def labels_of(path: str) -> str:
    """The label file that belongs to an image file."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{name.replace('images-idx3', 'labels-idx1')}"


def first_id(path: str) -> int:
    """The id of a file's first record: the number in the name of a part, else 0."""
    part = re.match(r"part-([0-9]+)-", path.rpartition("/")[2])
    return int(part[1]) if part else 0


class IdxReader(DataSourceReader):
    def __init__(self, options: dict):
        self.paths = _expand(options.get("path", ""))
        self.mode = options.get("mode", "records")
        self.kind = options.get("kind", "images")
        self.start = int(options.get("start", 0))
        self.end = int(options["end"]) if options.get("end") not in (None, "") else None
        self.step = int(options.get("records_per_partition", 65536))
        self.shards = int(options.get("shards", 0))
        if self.start < 0 or (self.end is not None and self.end < self.start) or self.step < 1:
            raise ValueError("invalid record range or partition size")

    def partitions(self):
        if self.mode == "headers":
            per = 256
            return [FileGroup(self.paths[i:i + per]) for i in range(0, len(self.paths), per)] or [FileGroup([])]
        want = LABELS_MAGIC if self.kind == "labels" else IMAGES_MAGIC
        parts = []
        for path in self.paths:
            magic, n, h, w = read_header(path)
            if magic != want:
                raise ValueError(f"{path}: not an IDX {self.kind} file")
            if self.kind == "pairs":
                magic, labelled, _, _ = read_header(labels_of(path))
                if magic != LABELS_MAGIC or labelled != n:
                    raise ValueError(f"{labels_of(path)}: not the labels of {n} images")
            first = first_id(path)
            lo, hi = max(0, self.start - first), n if self.end is None else min(self.end - first, n)
            step = (hi - lo) // self.shards if self.shards else self.step
            if self.shards and step < 1:
                raise ValueError(f"{path}: {hi - lo} records are too few for {self.shards} shards")
            for s in range(lo, lo + step * self.shards if self.shards else hi, step):
                parts.append(RecordRange(path, s, min(hi, s + step), h, w))
        return parts or [RecordRange("", 0, 0, 0, 0)]

    def read(self, partition):
        if isinstance(partition, FileGroup):
            rows = [(p, *read_header(p)) for p in partition.paths]
            if rows:
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array(cols[0], pa.string()), "magic": pa.array(cols[1], pa.int64()),
                    "n": pa.array(cols[2], pa.int64()),
                    "height": pa.array([h if m == IMAGES_MAGIC else None for m, h in zip(cols[1], cols[3])], pa.int32()),
                    "width": pa.array([w if m == IMAGES_MAGIC else None for m, w in zip(cols[1], cols[4])], pa.int32()),
                })
            return
        if partition.end <= partition.start:
            return
        images = None if self.kind == "labels" else partition.path
        labels = {"images": None, "labels": partition.path, "pairs": labels_of(partition.path)}[self.kind]
        files = {role: fs.open_input_file(local) for role, (fs, local) in
                 ((role, _fs(path)) for role, path in (("images", images), ("labels", labels)) if path)}
        size = partition.height * partition.width
        for s in range(partition.start, partition.end, READ_RECORDS):
            n = min(partition.end - s, READ_RECORDS)
            columns = {"path": pa.array([partition.path] * n, pa.string()),
                       "sample_id": pa.array(np.arange(s, s + n, dtype=np.int64) + first_id(partition.path))}
            if images:
                offsets = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * np.int32(size))
                data = pa.py_buffer(files["images"].read_at(size * n, IMAGES_HEADER + s * size))
                columns["height"] = pa.array(np.full(n, partition.height, dtype=np.int32))
                columns["width"] = pa.array(np.full(n, partition.width, dtype=np.int32))
                columns["pixels"] = pa.Array.from_buffers(pa.binary(), n, [None, offsets, data])
            if labels:
                label = np.frombuffer(files["labels"].read_at(n, LABELS_HEADER + s), np.uint8).astype(np.int32)
                if self.kind == "pairs" and (label > 9).any():
                    raise ValueError(f"{labels}: label_out_of_range")
                columns["label"] = pa.array(label)
            yield pa.RecordBatch.from_pydict(columns)
        for file in files.values():
            file.close()


@dataclass
class Written(WriterCommitMessage):
    """The part files of one task: first id, kind, records, image size and where they lie."""

    parts: list[tuple[int, str, int, tuple[int, int], str]]


class IdxWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, names: list[str]):
        self.folder = options["path"].rstrip("/")
        self.most = int(options.get("records_per_file", 16384))
        self.kinds = [kind for kind, column in (("images", "pixels"), ("labels", "label")) if column in names]
        if not self.kinds or "sample_id" not in names or self.most < 1:
            raise ValueError("IDX files need sample_id with pixels or label, and at least one record a file")
        fs, local = _fs(self.folder)
        if fs.get_file_info(local).type != pafs.FileType.NotFound:
            raise FileExistsError(f"{self.folder} already exists")
        parent, _, name = self.folder.rpartition("/")
        self.staging = f"{parent}/_{name}-{uuid.uuid4().hex}"
        # Tasks never make this folder, so one that outlives a failed write cannot bring it back.
        fs, local = _fs(self.staging)
        fs.create_dir(f"{local}/whole", recursive=True)

    def write(self, iterator) -> Written:
        from inkshard.sources.idx_writer import header

        fs, local = _fs(self.staging)
        parts, held, first, size = [], [], None, 0

        def flush():
            dims = {(h, w) for b in held for h, w in zip(*(b.column(c).unique().to_pylist() for c in ("height", "width")))} if "images" in self.kinds else {(0, 0)}
            if len(dims) > 1:
                raise ValueError(f"records from {first} on mix image sizes")
            dims = dims.pop()
            for kind in self.kinds:
                if kind == "images":
                    data = [binary_matrix(b.column("pixels")).tobytes() for b in held]
                    if sum(map(len, data)) != size * dims[0] * dims[1]:
                        raise ValueError(f"records from {first} on do not hold {dims[0]} x {dims[1]} pixels")
                else:
                    data = [b.column("label").to_numpy().astype(np.uint8).tobytes() for b in held]
                path = f"{local}/{uuid.uuid4().hex}"
                with fs.open_output_stream(path) as out:
                    for chunk in (header(kind, size, *dims), *data):
                        out.write(chunk)
                parts.append((first, kind, size, dims, path))

        for batch in iterator:
            ids = batch.column("sample_id").to_numpy()
            at = 0
            while at < len(ids):
                if held and (size == self.most or ids[at] != first + size):
                    flush()
                    held, size = [], 0
                if not held:
                    first = int(ids[at])
                jump = np.flatnonzero(np.diff(ids[at:]) != 1)
                n = min(len(ids) - at, self.most - size, int(jump[0]) + 1 if len(jump) else len(ids))
                held.append(batch.slice(at, n))
                at, size = at + n, size + n
        if held:
            flush()
        return Written(parts)

    def commit(self, messages) -> None:
        parts = sorted(part for m in messages if m is not None for part in m.parts)
        for (a, kind, n, _, _), (b, other, _, _, _) in zip(parts[::len(self.kinds)], parts[len(self.kinds)::len(self.kinds)]):
            if a + n > b:
                self.abort(messages)
                raise ValueError(f"record {b} was written twice")
        fs, local = _fs(self.staging)
        for first, kind, _, _, path in parts:
            suffix = {"images": "images-idx3-ubyte", "labels": "labels-idx1-ubyte"}[kind]
            fs.move(path, f"{local}/whole/part-{first:015d}-{suffix}")
        fs.move(f"{local}/whole", _fs(self.folder)[1])
        fs.delete_dir(local)

    def abort(self, messages) -> None:
        fs, local = _fs(self.staging)
        if fs.get_file_info(local).type != pafs.FileType.NotFound:
            # Tasks may still be adding files under the old name.
            fs.move(local, f"{local}-failed")
            fs.delete_dir(f"{local}-failed")


def register(spark) -> None:
    """Make ``spark.read.format("idx")`` available in this session."""
    spark.dataSource.register(IdxDataSource)
