"""Shard-averaged training as Spark jobs, on synthetic bar images whose class
sets the position of a bright bar (generated here, not real data)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkshard.plans import training
from inkshard.plans.training import RunSpec, TrainingError


def bars(spark, lo, hi):
    df = spark.range(lo, hi)
    label = (F.col("id") % 10).cast("int")
    pix = F.transform(
        F.sequence(F.lit(0), F.lit(783)),
        lambda p: F.when((F.floor(p / 28) >= 4 + 2 * label) & (F.floor(p / 28) < 6 + 2 * label), F.lit(160)).otherwise(F.lit(0))
        + (31 * F.col("id") + 17 * p + (F.col("id") * p) % 13) % 96,
    )
    packed = F.unhex(F.concat_ws("", F.transform(pix, lambda v: F.lpad(F.hex(v), 2, "0"))))
    return df.select(F.col("id").alias("sample_id"), label.alias("label"), packed.alias("pixels"),
                     F.lit(0).cast("long").alias("run"))


def test_bars_pixels(spark):
    row = bars(spark, 0, 1).first()
    px = np.frombuffer(row["pixels"], dtype=np.uint8)
    assert list(px[:4]) == [0, 17, 34, 51] and int(px.sum()) == 46136


def test_bars_first_round_matches_expected_figures(spark):
    result = training.fit(bars(spark, 0, 2000), bars(spark, 2000, 2400), [RunSpec(run=0, layers=[784, 50, 10])],
                          rounds=1, report_start=True)
    hist = {r: (loss, acc) for _, r, loss, acc in result.history}
    assert abs(hist[0][0] - 2.525253) < 1e-6 and hist[0][1] == pytest.approx(0.1)
    assert abs(hist[1][0] - 1.754988) < 1e-6 and hist[1][1] == 1.0


def test_result_does_not_depend_on_input_partitioning(spark):
    spec = [RunSpec(run=0, layers=[784, 8, 10], shards=3)]
    train, test = bars(spark, 0, 301), bars(spark, 301, 351)
    a = training.fit(train.repartition(1), test, spec, rounds=2)
    b = training.fit(train.repartition(7, "label"), test.repartition(5), spec, rounds=2)
    np.testing.assert_allclose(a.params[0], b.params[0], rtol=0, atol=1e-12)
    assert a.info[0]["q"] == 100


def test_runs_side_by_side_equal_runs_alone(spark):
    train = bars(spark, 0, 120).drop("run")
    test = bars(spark, 120, 160).drop("run")
    specs = [RunSpec(run=1, layers=[784, 6, 10], shards=2), RunSpec(run=2, layers=[784, 6, 10], shards=3, lr=0.01)]
    tagged = train.withColumn("run", F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))))
    tagged_test = test.withColumn("run", F.explode(F.array(F.lit(1).cast("long"), F.lit(2).cast("long"))))
    both = training.fit(tagged, tagged_test, specs, rounds=1)
    for spec in specs:
        alone = training.fit(train.withColumn("run", F.lit(spec.run).cast("long")),
                             test.withColumn("run", F.lit(spec.run).cast("long")), [spec], rounds=1)
        np.testing.assert_allclose(both.params[spec.run], alone.params[spec.run], rtol=0, atol=1e-12)


def test_shard_count_must_fit_rows(spark):
    with pytest.raises(TrainingError):
        training.fit(bars(spark, 0, 3), bars(spark, 3, 4), [RunSpec(run=0, layers=[784, 4, 10], shards=4)], rounds=1)
    with pytest.raises(TrainingError):
        training.fit(bars(spark, 0, 3), bars(spark, 3, 4), [RunSpec(run=0, layers=[784, 4, 10], shards=0)], rounds=1)


def test_remainder_rows_are_dropped(spark):
    sharded, info = training.shard_samples(bars(spark, 0, 10), [RunSpec(run=0, layers=[784, 4, 10], shards=4)])
    rows = sorted((r["shard"], r["sample_id"]) for r in sharded.select("shard", "sample_id").collect())
    assert rows == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 4), (2, 5), (3, 6), (3, 7)]
