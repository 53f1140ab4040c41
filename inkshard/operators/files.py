"""Catalogue and validation of landed IDX files.

Every function takes the raw listing (``path``, ``modified_at``, ``length``,
``content``) and works on header facts only. Payload bytes are dropped in the scan,
where only validation looks behind the first 16 of them, for labels out of range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshard.sources import idx


def idx_headers(files: DataFrame) -> DataFrame:
    """Header catalogue: one row per path from its latest version, with kind,
    magic, record count, image size and a usability status."""
    return idx.idx_headers(files).select(
        "path", "folder", "file_name", "modified_at", "length", "kind",
        "magic", "n", "height", "width", "status",
    )


def current_idx_catalogue(files: DataFrame) -> DataFrame:
    """Current version of every path, how many versions were seen and when the
    previous one landed."""
    versions = files.select(
        "path", "modified_at", "length", F.col("content").isNotNull().alias("readable")
    ).dropDuplicates(["path", "modified_at"])
    latest = versions.groupBy("path").agg(
        F.max_by(F.struct("modified_at", "length", "readable"), "modified_at").alias("v"),
        F.count("*").cast("int").alias("versions"),
    )
    previous = (
        versions.join(latest.select("path", F.col("v.modified_at").alias("latest")), "path")
        .where(F.col("modified_at") < F.col("latest"))
        .groupBy("path")
        .agg(F.max("modified_at").alias("previous_modified_at"))
    )
    return latest.join(previous, "path", "left").select(
        "path",
        F.col("v.modified_at").alias("modified_at"),
        F.col("v.length").alias("length"),
        F.col("v.readable").alias("readable"),
        "versions",
        "previous_modified_at",
    )


def validate_idx_files(files: DataFrame) -> DataFrame:
    """Quarantine report: one row per folder split that cannot be trained on,
    with the first failing check and the file it concerns."""
    checked = idx.validate_splits(idx.idx_headers(files, check_labels=True))
    return checked.where(F.col("reason").isNotNull()).select(
        "folder", "split", F.col("failing_file").alias("file_name"), "reason"
    )


def count_samples_from_headers(files: DataFrame) -> DataFrame:
    """Sample counts of every folder split from headers alone."""
    pairs = idx.split_pairs(idx.idx_headers(files))

    def ok_n(f):
        return F.when(f["status"] == "ok", f["n"])

    return pairs.where(F.col("img").isNotNull() | F.col("lab").isNotNull()).select(
        "folder",
        "split",
        F.coalesce(F.col("copies"), F.lit(1)).cast("int").alias("copies"),
        ok_n(F.col("img")).alias("n_images"),
        ok_n(F.col("lab")).alias("n_labels"),
    )


def idx_folder_inventory(files: DataFrame) -> DataFrame:
    """Per landing folder: files, bytes, completion marker, copies, header counts
    and whether both splits are ready for training."""
    headers = idx.idx_headers(files, check_labels=True)
    per_folder = headers.groupBy("folder").agg(
        F.count("*").cast("int").alias("n_files"),
        F.sum("length").alias("bytes"),
        F.max((F.col("file_name") == "_SUCCESS").cast("int")).cast("boolean").alias("success_marker"),
    )
    checked = idx.validate_splits(headers)
    per_split = checked.groupBy("folder").agg(
        F.max(F.when(F.col("split") == "train", F.col("copies"))).alias("copies"),
        F.max(F.when((F.col("split") == "train") & (F.col("img.status") == "ok"), F.col("img.n"))).alias("n_train"),
        F.max(F.when((F.col("split") == "test") & (F.col("img.status") == "ok"), F.col("img.n"))).alias("n_test"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("any_problem"),
    )
    return per_folder.join(per_split, "folder", "left").select(
        "folder",
        "n_files",
        "bytes",
        "success_marker",
        F.coalesce(F.col("copies"), F.lit(1)).cast("int").alias("copies"),
        "n_train",
        "n_test",
        F.coalesce(F.col("any_problem") == 0, F.lit(False)).alias("ready"),
    )


def ready_folders(files: DataFrame) -> DataFrame:
    """Folders whose train and test splits are both usable, with their counts
    and image size."""
    checked = idx.validate_splits(idx.idx_headers(files, check_labels=True))
    return checked.groupBy("folder").agg(
        F.max(F.col("reason").isNotNull().cast("int")).alias("any_problem"),
        F.max(F.when(F.col("split") == "train", F.col("img.n"))).alias("n_train"),
        F.max(F.when(F.col("split") == "test", F.col("img.n"))).alias("n_test"),
        F.max(F.when(F.col("split") == "train", F.col("copies"))).alias("copies"),
        F.max(F.col("img.height")).alias("height"),
        F.max(F.col("img.width")).alias("width"),
    ).where(F.col("any_problem") == 0).drop("any_problem")
