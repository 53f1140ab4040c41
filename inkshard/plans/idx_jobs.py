"""Jobs over the landed-file listing: header catalogue, validation, decoding of
image and label files, and ingestion of usable folders into a samples table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.operators import datasets, files as file_ops
from inkshard.session import job_dir, qualified, read_table
from inkshard.sources import idx


def _files(spark, root):
    return read_table(spark, root, "idx_files")


def idx_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header catalogue of every landed file, with a usability status."""
    return file_ops.idx_headers(_files(spark, root))


def current_idx_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every path and how many versions were seen."""
    return file_ops.current_idx_catalogue(_files(spark, root))


def validate_idx_files(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine report of unusable folder splits. The report is also stored
    for the trainer and ingest jobs."""
    report = file_ops.validate_idx_files(_files(spark, root))
    path = qualified(spark, quarantine_dir) or job_dir(spark, "quarantine", "idx_splits", fresh=True)
    report.write.parquet(path)
    return spark.read.parquet(path)


def count_samples_from_headers(spark: SparkSession, root: str) -> DataFrame:
    return file_ops.count_samples_from_headers(_files(spark, root))


def idx_folder_inventory(spark: SparkSession, root: str) -> DataFrame:
    return file_ops.idx_folder_inventory(_files(spark, root))


def read_idx_images(spark: SparkSession, root: str) -> DataFrame:
    """One row per image record of every usable image file."""
    return idx.read_images(_files(spark, root))


def read_idx_labels(spark: SparkSession, root: str) -> DataFrame:
    """One row per label record of every usable label file."""
    return idx.read_labels(_files(spark, root))


def read_idx_image_range(spark: SparkSession, root: str, path: str | None = None, start: int = 0,
                         end: int | None = None) -> DataFrame:
    """Records [start, min(end, n)) of one image file, with ids as in the whole
    file. Without a path, the training images of the first ready folder."""
    if start < 0 or (end is not None and start > end):
        raise ValueError(f"invalid record range [{start}, {end})")
    files = _files(spark, root)
    if path is None:
        from inkshard.plans.folder_jobs import pick_folder

        path = datasets.folder_paths(pick_folder(files))["train_images"]
    row = idx.idx_headers(files).where(F.col("path") == path).select("kind", "status").first()
    if row is None or row["status"] != "ok" or row["kind"] != "images":
        raise datasets.InvalidInput(f"{path}: not a usable image file")
    records = idx.read_images(files.where(F.col("path") == path), start, end)
    return records.select("sample_id", "height", "width", "pixels")


def ingest_idx_drops(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store every sample of every usable folder split as labelled image rows,
    and the unusable splits in a quarantine table beside it. Re-running over
    unchanged files gives the same table (in a new folder; nothing is
    overwritten)."""
    files = _files(spark, root)
    pairs, quarantine = datasets.usable_split_pairs(files)
    out_dir = qualified(spark, out_dir) or job_dir(spark, "ingest_idx_drops", fresh=True)
    quarantine.write.parquet(f"{out_dir}/quarantine")
    samples = datasets.decode_split_pairs(pairs).select(
        "folder", "split", "sample_id", "height", "width", "pixels", "label"
    )
    samples.write.parquet(f"{out_dir}/samples")
    return spark.read.parquet(f"{out_dir}/samples")
