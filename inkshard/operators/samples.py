"""Ranges, copies and contiguous shards of one dataset split of prepared samples,
whose ids are dense. Shard boundaries are a function of the dense sample id alone,
never of Spark's physical partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshard.operators import frames


def _split_rows(prepared: DataFrame, dataset: str, split: str) -> DataFrame:
    return prepared.where((F.col("dataset") == dataset) & (F.col("split") == split))


def slice_samples(prepared: DataFrame, dataset: str, split: str, start: int, end: int | None) -> DataFrame:
    """Samples with start <= sample_id < end (ids are not rebased)."""
    return frames.slice_samples(_split_rows(prepared, dataset, split), start, end).select(
        "sample_id", "position", "image_id", "label", "pixels")


def replicate(prepared: DataFrame, dataset: str, split: str, copies: int) -> DataFrame:
    """``copies`` whole copies in order, each row with the id it had before."""
    rows = _split_rows(prepared, dataset, split)
    return frames.replicate(rows.withColumn("source_sample_id", F.col("sample_id")), copies, rows.count()).select(
        "sample_id", "source_sample_id", "copy", "position", "label", "pixels")


def assign_shards(prepared: DataFrame, dataset: str, split: str = "train", shards: int = 4,
                  remainder: str = "drop") -> DataFrame:
    """Contiguous shards of equal size; the remainder is dropped ('drop') or added to
    the last shard ('last')."""
    rows = _split_rows(prepared, dataset, split)
    return frames.assign_shards(rows, shards, remainder, rows.count()).select("sample_id", "position", "label", "shard")


def shard_label_balance(prepared: DataFrame, dataset: str, shards: int = 4, num_classes: int = 10) -> DataFrame:
    """Samples of each label in each shard, with zero counts, and the share of
    the shard's size."""
    assigned = assign_shards(prepared, dataset, "train", shards)
    q = _split_rows(prepared, dataset, "train").count() // shards
    counts = assigned.groupBy("shard", "label").agg(F.count("*").alias("n"))
    grid = prepared.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(num_classes - 1))).alias("label"),
    )
    return grid.join(counts, ["shard", "label"], "left").select(
        "shard", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        (F.coalesce("n", F.lit(0)) / F.lit(q)).alias("share"),
    )
