"""Approximate profiles against exact counts on the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from inkshard.operators import captures, profiles
from inkshard.session import read_table


def test_heavy_hitters_bounds(spark, sf001):
    images = read_table(spark, sf001, "digit_images")
    got = {(r["dataset"], r["writer_id"]): r for r in profiles.approx_writer_heavy_hitters(images).collect()}
    caps = captures.clean_captures(images)
    totals = {r["dataset"]: r["n"] for r in caps.groupBy("dataset").agg(F.count("*").alias("n")).collect()}
    exact = caps.where(F.col("writer_id").isNotNull()).groupBy("dataset", "writer_id").count().collect()
    for r in exact:
        n = totals[r["dataset"]]
        key = (r["dataset"], r["writer_id"])
        if r["count"] >= 0.01 * n:
            assert key in got
        if r["count"] < 0.005 * n:
            assert key not in got
        if key in got:
            assert got[key]["n_total"] == n
            assert abs(got[key]["estimated_n"] - r["count"]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries(spark):
    # Made-up rows: one writer holds a third of the captures, the rest are spread thin.
    rows = [(i, "d", "train", i, 1, 1, b"\x01", 7 if i % 3 == 0 else 1000 + i, None, None) for i in range(3000)]
    df = spark.createDataFrame(rows, "image_id long, dataset string, split string, position long, height int, "
                                     "width int, pixels binary, writer_id long, captured_at timestamp, "
                                     "ingested_at timestamp").repartition(6)
    got = profiles.approx_writer_heavy_hitters(df, min_share=0.1, error=0.05).collect()
    assert [(r["writer_id"]) for r in got] == [7]
    assert abs(got[0]["estimated_n"] - 1000) <= 0.05 * 3000


def test_distinct_images_estimate_is_close(spark, sf001):
    images = read_table(spark, sf001, "digit_images")
    got = {r["dataset"]: r for r in profiles.approx_distinct_images(images).collect()}
    caps = captures.clean_captures(images)
    exact = caps.groupBy("dataset").agg(F.count_distinct("height", "width", "pixels").alias("d"), F.count("*").alias("n"))
    for r in exact.collect():
        assert got[r["dataset"]]["clean"] == r["n"]
        assert abs(got[r["dataset"]]["distinct_images"] - r["d"]) <= 0.05 * r["d"]
