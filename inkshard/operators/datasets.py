"""Landing folders as training data: file choice, strict validation and decoding
of image and label files into paired, prepared samples.

Images and labels of one split are paired at file level (one row holding both
files) and decoded together in the task, so pairing record i with label i needs
no record-level join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions.arrays import binary_matrix, list_array
from inkshard.functions.columns import one_hot
from inkshard.sources import idx

PAIR_RECORD = T.StructType([
    T.StructField("folder", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("label", T.IntegerType()),
])


class InvalidInput(ValueError):
    """Raised when input files or parameters cannot be used; names the file."""


def folder_paths(folder: str, copies: int = 1) -> dict[str, str]:
    """The four file paths of a folder; train names gain '-k' when k > 1."""
    folder = folder.rstrip("/")
    suffix = f"-{copies}" if copies > 1 else ""
    return {
        "train_images": f"{folder}/{idx.TRAIN_IMAGES}{suffix}",
        "train_labels": f"{folder}/{idx.TRAIN_LABELS}{suffix}",
        "test_images": f"{folder}/{idx.TEST_IMAGES}",
        "test_labels": f"{folder}/{idx.TEST_LABELS}",
    }


def _file_problem(row, kind: str):
    if row is None:
        return "missing"
    if not row["readable"]:
        return "unreadable"
    if row["status"] in ("short_header", "bad_magic", "bad_length"):
        return row["status"]
    if row["kind"] != kind:
        return "not_idx"
    if kind == "labels" and row["bad_label"]:
        return "label_out_of_range"
    return None


def check_folder(files: DataFrame, folder: str, copies: int = 1, splits: tuple[str, ...] = ("train", "test")) -> dict:
    """Validate the files of a folder's splits from their headers, raising
    ``InvalidInput`` naming the first bad file. Returns header facts per role. Only
    one header row per file reaches the driver."""
    if copies < 1:
        raise InvalidInput(f"copies must be at least 1, got {copies}")
    paths = [p for role, p in folder_paths(folder, copies).items() if role.startswith(splits)]
    return check_header_rows(header_rows(files, paths), folder, copies, splits)


def header_rows(files: DataFrame, paths: list[str]) -> dict:
    """Header facts of the named files, by path. The path filter reaches the
    scan, so only these files' bytes are read; one small row per file returns."""
    headers = idx.idx_headers(files.where(F.col("path").isin(paths)), check_labels=True)
    return {r["path"]: r for r in headers.collect()}


def check_header_rows(found: dict, folder: str, copies: int = 1, splits: tuple[str, ...] = ("train", "test")) -> dict:
    """Validate the files of a folder's splits given their header rows; raises
    ``InvalidInput`` naming the first bad file."""
    paths = {role: p for role, p in folder_paths(folder, copies).items() if role.startswith(splits)}
    facts = {}
    for role, path in paths.items():
        kind = "images" if role.endswith("images") else "labels"
        row = found.get(path)
        problem = _file_problem(row, kind)
        if problem:
            raise InvalidInput(f"{path}: {problem}")
        facts[role] = row
    for split in splits:
        n_img, n_lab = facts[f"{split}_images"]["n"], facts[f"{split}_labels"]["n"]
        if n_img != n_lab:
            raise InvalidInput(
                f"{paths[split + '_images']} has {n_img} images but "
                f"{paths[split + '_labels']} has {n_lab} labels"
            )
    return {"paths": paths, "facts": facts}


def decode_split_pairs(pairs: DataFrame) -> DataFrame:
    """Rows of (folder, split, images, labels, n, height, width) with whole file
    bytes to one row per record: folder, split, sample_id, height, width,
    pixels, label."""
    src = pairs.select(
        "folder", "split", "images", "labels", "n", "height", "width",
        F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("end"),
    )
    return src.mapInArrow(idx.decode_pairs, PAIR_RECORD)


def _content(files: DataFrame) -> DataFrame:
    return idx.current_files(files).select("path", "content")


def folder_records(files: DataFrame, folder: str, copies: int = 1, checked: dict | None = None,
                   splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Paired records of those of a folder's ``splits`` that were checked."""
    return records_of(files, {folder.rstrip("/"): checked or check_folder(files, folder, copies)}, splits)


def records_of(files: DataFrame, checked: dict[str, dict], splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Paired records of several checked folders, read at once. The keys of ``checked``
    stand in the column ``folder``."""
    rows = []
    for key, folder in checked.items():
        paths, facts = folder["paths"], folder["facts"]
        for split in splits:
            if f"{split}_images" in paths:
                images = facts[f"{split}_images"]
                rows.append((key, split, paths[f"{split}_images"], paths[f"{split}_labels"],
                             int(images["n"]), int(images["height"]), int(images["width"])))
    plan = files.sparkSession.createDataFrame(
        rows, "folder string, split string, img_path string, lab_path string, n long, height int, width int")
    content = _content(files.where(F.col("path").isin(sorted({path for r in rows for path in r[2:4]}))))
    return decode_split_pairs(_attach_content(plan, content, broadcast_plan=True))


def _attach_content(plan: DataFrame, content: DataFrame, broadcast_plan: bool) -> DataFrame:
    """Join image and label file bytes to plan rows (img_path, lab_path, ...).
    A plan built on the driver is broadcast, so file bytes never are."""
    def side(df):
        return F.broadcast(df) if broadcast_plan else df

    with_images = content.withColumnRenamed("path", "img_path").withColumnRenamed("content", "images").join(
        side(plan), "img_path")
    labels = content.withColumnRenamed("path", "lab_path").withColumnRenamed("content", "labels").join(
        side(plan.select("lab_path")), "lab_path", "left_semi")
    return with_images.join(labels, "lab_path")


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def scaled_features(pixels):
    """Pixel bytes (0-255) divided by 255.0, as doubles in row-major order.
    Rows may differ in length; each is converted on its own slice."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    n = len(pixels)
    if n == 0:
        return pa.array([], type=pa.list_(pa.float64()))
    lengths = pc.binary_length(pixels).to_numpy(zero_copy_only=False)
    if pixels.null_count == 0 and np.all(lengths == lengths[0]):
        return list_array(binary_matrix(pixels).astype(np.float64) / 255.0)
    out = []
    for v in pixels:
        b = v.as_buffer()
        out.append(None if b is None else (np.frombuffer(b, dtype=np.uint8) / 255.0).tolist())
    return pa.array(out, type=pa.list_(pa.float64()))


def prepare(records: DataFrame, num_classes: int = 10) -> DataFrame:
    """Add ``features`` (bytes / 255.0) and the one-hot ``target``."""
    return records.withColumn("features", scaled_features("pixels")).withColumn(
        "target", one_hot("label", num_classes)
    )


def load_dataset(files: DataFrame, folder: str, copies: int = 1) -> DataFrame:
    """A folder's train and test sets as prepared samples."""
    records = folder_records(files, folder, copies)
    return prepare(records).select(
        "split", "sample_id", "label", "height", "width", "features", "target"
    )


def usable_splits(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every usable folder split with its paths and header facts, quarantine rows)."""
    checked = idx.validate_splits(idx.idx_headers(files, check_labels=True))
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "folder", "split", F.col("failing_file").alias("file_name"), "reason"
    )
    usable = checked.where(F.col("reason").isNull()).select(
        "folder", "split",
        F.col("img.path").alias("img_path"), F.col("lab.path").alias("lab_path"),
        F.col("img.n").alias("n"), F.col("img.height").alias("height"), F.col("img.width").alias("width"),
    )
    return usable, quarantine


def with_content(splits: DataFrame, files: DataFrame) -> DataFrame:
    """Folder splits with the bytes of their files as images and labels."""
    return _attach_content(splits, _content(files), broadcast_plan=False)


def usable_split_pairs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pairs with file bytes of every usable folder split, quarantine rows)."""
    usable, quarantine = usable_splits(files)
    return with_content(usable, files), quarantine


def test_records(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Paired records of the t10k files of every folder in ``folders`` (column
    ``folder``). Other files are left out before any content is read or moved."""
    pairs = folders.select("folder").distinct().select(
        "folder",
        F.lit("test").alias("split"),
        F.concat(F.col("folder"), F.lit("/" + idx.TEST_IMAGES)).alias("img_path"),
        F.concat(F.col("folder"), F.lit("/" + idx.TEST_LABELS)).alias("lab_path"),
    )
    named = F.col("path").endswith("/" + idx.TEST_IMAGES) | F.col("path").endswith("/" + idx.TEST_LABELS)
    chosen = pairs.select(F.explode(F.array("img_path", "lab_path")).alias("path"))
    own = files.where(named)
    headers = idx.idx_headers(own.join(chosen, "path", "left_semi")).select(F.col("path").alias("img_path"), "n", "height", "width")
    content = _content(own).join(chosen, "path", "left_semi")
    return decode_split_pairs(_attach_content(pairs.join(headers, "img_path"), content, broadcast_plan=False))
