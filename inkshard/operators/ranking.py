"""Exact ranks and order statistics without single-task windows.

A window partitioned by a whole group (say, one dataset) sends every row of that
group to one task. These operators keep exact answers while bounding the rows
any one task holds: dense indexes go through fixed-width buckets of the ordering
value, and quantiles through a range-partitioned sort.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an ordering-value bucket; one bucket of unique values holds at most
# this many rows, which bounds each window partition.
BUCKET_WIDTH = 1 << 16


def dense_index(df: DataFrame, groups: list[str], order: str, out: str = "sample_id",
                bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out`` = 0-based rank of a row by the integer column ``order``
    (unique within its group) among the rows of its group.

    Per-bucket counts give each bucket its offset (a small table), and a window
    over one bucket gives the rank inside it, so no task sees more than one
    bucket of rows of a group.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket")
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*groups, "_bucket").orderBy(order)
    return (
        tagged.join(offsets, [*groups, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.row_number().over(inner) - 1).cast("long"))
        .drop("_bucket", "_offset")
    )


def nearest_rank_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                           num_partitions: int | None = None) -> DataFrame:
    """Exact nearest-rank quantiles per group: for probability p the smallest
    value v with at least p*n of the group's values <= v (rank ceil(p*n)).

    The values are range-partitioned and sorted, so a large group spreads over
    many tasks; per-partition counts (a small table) locate each wanted rank,
    and only the selected rows are read back. Returns (group, p, value).
    """
    spark = df.sparkSession
    num_partitions = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(group, value).where(F.col(value).isNotNull())
    ordered = (
        data.repartitionByRange(num_partitions, group, value)
        .sortWithinPartitions(group, value)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        stats = ordered.groupBy("_pid", group).agg(F.count("*").alias("n"), F.min("_id").alias("first")).collect()
        per_group: dict = {}
        for r in stats:
            per_group.setdefault(r[group], []).append((r["_pid"], r["n"], r["first"]))
        wanted = []
        for g, parts in per_group.items():
            parts.sort()
            total = sum(n for _, n, _ in parts)
            for p in probs:
                k = max(1, math.ceil(p * total - 1e-9))
                seen = 0
                for _, n, first in parts:
                    if seen + n >= k:
                        wanted.append((g, float(p), int(first + (k - seen - 1))))
                        break
                    seen += n
        if not wanted:
            return spark.createDataFrame([], f"{group} {data.schema[group].dataType.simpleString()}, p double, value double")
        targets = spark.createDataFrame(wanted, [group, "p", "_id"]).select(
            F.col(group).cast(data.schema[group].dataType).alias(group), "p", "_id"
        )
        picked = ordered.join(F.broadcast(targets.drop(group)), "_id").select(group, "p", F.col(value).alias("value"))
        rows = picked.collect()
    finally:
        ordered.unpersist()
    return spark.createDataFrame(rows, f"{group} {data.schema[group].dataType.simpleString()}, p double, value double")
