"""IDX binary files as Spark tables.

Landed files arrive as a listing table (``path``, ``modified_at``, ``length``,
``content``). This module resolves each path to its current version, decodes
headers with built-in expressions on the first 16 bytes only, and decodes record
payloads inside tasks with NumPy and Arrow (zero-copy slices of the file bytes),
so no payload ever passes through the driver.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions.columns import (
    IMAGES_HEADER,
    IMAGES_MAGIC,
    LABELS_HEADER,
    LABELS_MAGIC,
    be_u32,
    file_name,
    folder_of,
)

# Largest 32-bit signed value; larger header words cannot be image sides.
INT_MAX = 2**31 - 1
# Records per Arrow batch when decoding; bounds task memory for large files.
DECODE_BATCH = 8192
# Most listing rows whose places are sent to every task, at some hundred bytes each.
MOST_SENT = 200_000

# Stands for a number of copies in a file name that has more digits than any number type.
MANY_COPIES = Decimal(10**38 - 1)
IDX_NAME = r"-idx([13])-ubyte(-([0-9]+))?$"
# Standard file names of a data set: training and test images and labels.
TRAIN_IMAGES = "train-images-idx3-ubyte"
TRAIN_LABELS = "train-labels-idx1-ubyte"
TEST_IMAGES = "t10k-images-idx3-ubyte"
TEST_LABELS = "t10k-labels-idx1-ubyte"


def idx_kind(name: Column) -> Column:
    digit = F.regexp_extract(name, IDX_NAME, 1)
    return (
        F.when(digit == "3", F.lit("images"))
        .when(digit == "1", F.lit("labels"))
        .otherwise(F.lit("other"))
    )


def header_status(kind, readable, actual_len, length, magic, n, height, width) -> Column:
    """First failing check of one file: unreadable, not_idx, short_header,
    bad_magic, bad_length, else ok."""
    images = kind == "images"
    need = F.when(images, F.lit(IMAGES_HEADER)).otherwise(F.lit(LABELS_HEADER))
    want_magic = F.when(images, F.lit(IMAGES_MAGIC)).otherwise(F.lit(LABELS_MAGIC))
    # Decimal arithmetic: a corrupt header can claim sizes whose product
    # overflows a long, which ANSI mode would turn into an error.
    wide = n.cast("decimal(38,0)")
    expected = F.when(images, IMAGES_HEADER + wide * height * width).otherwise(LABELS_HEADER + wide)
    return (
        F.when(~readable, F.lit("unreadable"))
        .when(kind == "other", F.lit("not_idx"))
        .when(actual_len < need, F.lit("short_header"))
        .when(magic != want_magic, F.lit("bad_magic"))
        .when(F.coalesce(length != expected, F.lit(True)), F.lit("bad_length"))
        .otherwise(F.lit("ok"))
    )


def file_facts(files: DataFrame, check_labels: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per listing row: header fields and checks computed from the first 16 bytes. With
    ``check_labels``, ``bad_label`` says whether a label file holds a byte above 9; without
    it nothing is read behind the headers, and it is null. Of the payload only columns in
    ``keep`` stay."""
    name = file_name("path")
    kind = idx_kind(name)
    c = F.col("content")
    facts = files.select(
        "path",
        "modified_at",
        "length",
        folder_of("path").alias("folder"),
        name.alias("file_name"),
        kind.alias("kind"),
        c.isNotNull().alias("readable"),
        F.octet_length(c).alias("actual_len"),
        be_u32(c, 0).alias("w0"),
        be_u32(c, 4).alias("w1"),
        be_u32(c, 8).alias("w2"),
        be_u32(c, 12).alias("w3"),
        (F.when(kind == "labels", F.decode(F.substring(c, LABELS_HEADER + 1, INT_MAX), "ISO-8859-1").rlike(r"[^\x00-\x09]"))
         if check_labels else F.lit(None).cast("boolean")).alias("bad_label"),
        *keep,
    )
    is_idx = F.col("kind") != "other"
    images = F.col("kind") == "images"
    return facts.select(
        "path", "folder", "file_name", "modified_at", "length", "kind", "readable",
        "actual_len", "bad_label", *keep,
        F.when(is_idx, F.col("w0")).alias("magic"),
        F.when(is_idx, F.col("w1")).alias("n"),
        F.when(images & (F.col("w2") <= INT_MAX), F.col("w2")).cast("int").alias("height"),
        F.when(images & (F.col("w3") <= INT_MAX), F.col("w3")).cast("int").alias("width"),
    ).withColumn(
        "status",
        header_status(
            F.col("kind"), F.col("readable"), F.col("actual_len"), F.col("length"),
            F.col("magic"), F.col("n"), F.col("height"), F.col("width"),
        ),
    )


def current_versions(files: DataFrame) -> DataFrame:
    """One row per path from its latest ``modified_at``; repeated listing rows of
    the same version count once. Keeps every column of the winning row."""
    cols = [c for c in files.columns if c not in ("path", "modified_at")]
    return files.groupBy("path").agg(
        F.max_by(F.struct("modified_at", *cols), "modified_at").alias("v")
    ).select("path", "v.*")


def current_files(files: DataFrame) -> DataFrame:
    """The latest version of every path, once, with all columns.

    Which rows these are is told from paths, times and the rows' places in the stored
    listing, so file contents are not shuffled: the places go to the tasks that read the
    listing, unless there are too many. A listing that is not read from files has no
    places, and its rows are compared whole."""
    try:
        placed = files.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    except AnalysisException:
        return current_versions(files)
    latest = placed.groupBy("path").agg(F.max(F.struct("modified_at", "place")).alias("v")).select("v.place")
    if files.select("path").count() <= MOST_SENT:
        latest = F.broadcast(latest)
    return placed.join(latest, "place", "left_semi").select(*files.columns)


def idx_headers(files: DataFrame, check_labels: bool = False) -> DataFrame:
    """Header catalogue of every current file, without moving payloads."""
    facts = current_versions(file_facts(files, check_labels))
    return facts.select(
        "path", "folder", "file_name", "modified_at", "length", "kind",
        "magic", "n", "height", "width", "status", "bad_label", "readable",
    )


def _split_files(headers: DataFrame) -> DataFrame:
    """Tag current IDX files with their folder split ('train' or 'test'), copies
    k and role, choosing the base train pair or, when neither base train file
    exists, the '-k' pair with the smallest k."""
    parsed = headers.where(F.col("kind") != "other").select(
        "*",
        F.regexp_extract("file_name", r"^(train|t10k)-(images|labels)-idx[13]-ubyte(-([0-9]+))?$", 1).alias("prefix"),
        F.regexp_extract("file_name", r"^(train|t10k)-(images|labels)-idx[13]-ubyte(-([0-9]+))?$", 2).alias("role"),
        F.regexp_extract("file_name", r"-ubyte-([0-9]+)$", 1).alias("k_text"),
    )
    parsed = parsed.where(F.col("prefix") != "").withColumn(
        "k", F.when(F.col("k_text") != "", F.coalesce(F.col("k_text").try_cast("decimal(38,0)"), F.lit(MANY_COPIES)))
    )
    # The role in the name must agree with the kind (images are idx3, labels idx1).
    parsed = parsed.where(
        ((F.col("role") == "images") & (F.col("kind") == "images"))
        | ((F.col("role") == "labels") & (F.col("kind") == "labels"))
    )
    choice = (
        parsed.where(F.col("prefix") == "train")
        .groupBy("folder")
        .agg(
            F.max(F.col("k").isNull().cast("int")).alias("has_base"),
            F.min("k").alias("min_k"),
        )
        .select("folder", F.when(F.col("has_base") == 1, F.lit(None).cast("decimal(38,0)")).otherwise(F.col("min_k")).alias("train_k"))
    )
    tagged = parsed.join(choice, "folder", "left")
    keep = ((F.col("prefix") == "t10k") & F.col("k").isNull()) | (
        (F.col("prefix") == "train") & F.col("k").eqNullSafe(F.col("train_k"))
    )
    return tagged.where(keep).select(
        "*",
        F.when(F.col("prefix") == "train", F.lit("train")).otherwise(F.lit("test")).alias("split"),
        F.when(F.col("prefix") == "train", F.coalesce(F.col("train_k"), F.lit(1))).otherwise(F.lit(1)).try_cast("int").alias("copies"),
    )


def split_pairs(headers: DataFrame) -> DataFrame:
    """One row per folder and split that has an IDX-named file, with the image
    and label file facts side by side (null structs for missing files)."""
    splits = (
        headers.where(F.col("kind") != "other").select("folder").distinct()
        .select("folder", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
    )
    files = _split_files(headers)
    fact = F.struct("path", "file_name", "readable", "status", "magic", "n", "height", "width", "bad_label", "length", "modified_at")
    pairs = files.groupBy("folder", "split").agg(
        F.max_by(F.when(F.col("role") == "images", fact), F.when(F.col("role") == "images", F.lit(1))).alias("img"),
        F.max_by(F.when(F.col("role") == "labels", fact), F.when(F.col("role") == "labels", F.lit(1))).alias("lab"),
        F.max("copies").alias("copies"),
    )
    return splits.join(pairs, ["folder", "split"], "left")


def split_problem(img: Column, lab: Column, split: Column) -> tuple[Column, Column]:
    """(reason, failing file name) for a folder split; reason null when usable. A
    missing file has the name that would pair with the other one."""
    base = lambda train, test: F.when(split == "train", F.lit(train)).otherwise(F.lit(test))
    img_name = F.coalesce(img["file_name"], F.replace(lab["file_name"], F.lit("labels-idx1"), F.lit("images-idx3")),
                          base(TRAIN_IMAGES, TEST_IMAGES))
    lab_name = F.coalesce(lab["file_name"], F.replace(img["file_name"], F.lit("images-idx3"), F.lit("labels-idx1")),
                          base(TRAIN_LABELS, TEST_LABELS))
    def checks(f: Column):
        return [
            (f.isNull(), "missing"),
            (~f["readable"], "unreadable"),
            (f["status"] == "short_header", "short_header"),
            (f["status"] == "bad_magic", "bad_magic"),
            (f["status"] == "bad_length", "bad_length"),
        ]

    reason = None
    name = None
    for f, file_name in ((img, img_name), (lab, lab_name)):
        for cond, r in checks(f):
            reason = F.when(cond, F.lit(r)) if reason is None else reason.when(cond, F.lit(r))
            name = F.when(cond, file_name) if name is None else name.when(cond, file_name)
    mismatch = img["n"] != lab["n"]
    out_of_range = F.coalesce(lab["bad_label"], F.lit(False))
    reason = reason.when(mismatch, F.lit("count_mismatch")).when(out_of_range, F.lit("label_out_of_range"))
    name = name.when(mismatch, F.lit(None).cast("string")).when(out_of_range, lab["file_name"])
    return reason, name


def validate_splits(headers: DataFrame) -> DataFrame:
    """Every folder split with its image and label files and the first problem."""
    pairs = split_pairs(headers)
    reason, name = split_problem(F.col("img"), F.col("lab"), F.col("split"))
    return pairs.select("*", reason.alias("reason"), name.alias("failing_file"))


# ---------------------------------------------------------------------------
# Record decoding, inside tasks


def _slices(buf: pa.Buffer, offset: int, size: int, count: int) -> pa.Array:
    """``count`` fixed-size records of ``size`` bytes starting at ``offset``, as a
    binary Arrow array sharing the file's memory."""
    data = buf.slice(offset, size * count)
    offsets = pa.py_buffer(np.arange(0, size * count + 1, size, dtype=np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), count, [None, offsets, data])


def decode_pairs(batches, batch_size: int = DECODE_BATCH, keep=("folder", "split")):
    """Decode rows holding an image file and its label file into paired records.

    Input columns: the ``keep`` columns, ``images`` and ``labels`` (whole file
    bytes), ``n``, ``height``, ``width`` and ``start``/``end`` record bounds.
    Output: the ``keep`` columns, sample_id, height, width, pixels, label.
    """
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            img = row["images"].as_buffer()
            lab = row["labels"].as_buffer()
            h = row["height"].as_py()
            w = row["width"].as_py()
            n = row["n"].as_py()
            start = row["start"].as_py() or 0
            end = min(row["end"].as_py() if row["end"].as_py() is not None else n, n)
            size = h * w
            labels = np.frombuffer(lab, dtype=np.uint8, offset=LABELS_HEADER, count=n)
            for s in range(start, end, batch_size):
                e = min(end, s + batch_size)
                count = e - s
                out = {k: pa.array([row[k].as_py()] * count, type=batch.schema.field(k).type) for k in keep}
                out["sample_id"] = pa.array(np.arange(s, e, dtype=np.int64))
                out["height"] = pa.array(np.full(count, h, dtype=np.int32))
                out["width"] = pa.array(np.full(count, w, dtype=np.int32))
                out["pixels"] = _slices(img, IMAGES_HEADER + s * size, size, count)
                out["label"] = pa.array(labels[s:e].astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)


def decode_images(batches, batch_size: int = DECODE_BATCH):
    """Rows of (path, content, n, height, width, start, end) to image records."""
    for batch in batches:
        for i in range(batch.num_rows):
            path = batch.column("path")[i].as_py()
            buf = batch.column("content")[i].as_buffer()
            n = batch.column("n")[i].as_py()
            h = batch.column("height")[i].as_py()
            w = batch.column("width")[i].as_py()
            start = batch.column("start")[i].as_py() or 0
            end_v = batch.column("end")[i].as_py()
            end = n if end_v is None else min(end_v, n)
            size = h * w
            for s in range(start, end, batch_size):
                e = min(end, s + batch_size)
                count = e - s
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * count, type=pa.string()),
                    "sample_id": pa.array(np.arange(s, e, dtype=np.int64)),
                    "height": pa.array(np.full(count, h, dtype=np.int32)),
                    "width": pa.array(np.full(count, w, dtype=np.int32)),
                    "pixels": _slices(buf, IMAGES_HEADER + s * size, size, count),
                })


def decode_labels(batches, batch_size: int = DECODE_BATCH):
    """Rows of (path, content, n) to label records."""
    for batch in batches:
        for i in range(batch.num_rows):
            path = batch.column("path")[i].as_py()
            buf = batch.column("content")[i].as_buffer()
            n = batch.column("n")[i].as_py()
            labels = np.frombuffer(buf, dtype=np.uint8, offset=LABELS_HEADER, count=n).astype(np.int32)
            for s in range(0, n, batch_size):
                e = min(n, s + batch_size)
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * (e - s), type=pa.string()),
                    "sample_id": pa.array(np.arange(s, e, dtype=np.int64)),
                    "label": pa.array(labels[s:e]),
                })


IMAGE_RECORD = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])
LABEL_RECORD = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("label", T.IntegerType()),
])


def usable_file_content(files: DataFrame, kind: str) -> DataFrame:
    """Current versions of files of one kind whose header status is ok, with
    their bytes: path, content, n, height, width."""
    facts = file_facts(current_files(files), keep=("content",))
    return facts.where((F.col("status") == "ok") & (F.col("kind") == kind)).select("path", "content", "n", "height", "width")


def read_images(files: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """One row per image record of every usable image file (optionally only the
    half-open record range [start, end))."""
    src = usable_file_content(files, "images").select(
        "path", "content", "n", "height", "width",
        F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end"),
    )
    return src.mapInArrow(decode_images, IMAGE_RECORD)


def read_labels(files: DataFrame) -> DataFrame:
    """One row per label record of every usable label file, values as read."""
    src = usable_file_content(files, "labels").select("path", "content", "n")
    return src.mapInArrow(decode_labels, LABEL_RECORD)
