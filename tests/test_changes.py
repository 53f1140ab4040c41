"""Differences between table versions and writing sessions, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from inkshard.operators import captures
from inkshard.operators.changes import table_changes, with_changes
from inkshard.operators.profiles import capture_volume
from inkshard.session import read_table


def test_changes_turn_one_version_into_the_other(spark):
    rnd = random.Random(5)
    keys = [(g, i) for g in ("a", "b", None) for i in range(40)]
    version = lambda: {k: (rnd.choice([None, 1, 2]), rnd.choice([b"", b"x", None]), rnd.random()) for k in keys if rnd.random() < 0.7}
    one, two = version(), version()
    schema = "grp string, id long, n int, data binary, note double"
    table = lambda rows: spark.createDataFrame([(*k, *v) for k, v in rows.items()], schema)
    found = table_changes(table(one), table(two).union(table(two)), ["grp", "id"], ignore=("note",))
    expected = {k: "insert" if k not in one else "delete" if k not in two else "update"
                for k in keys if one.get(k, ())[:2] != two.get(k, ())[:2] or (k in one) != (k in two)}
    assert {(r.grp, r.id): r.change for r in found.collect()} == expected
    exact = with_changes(table(one), table_changes(table(one), table(two), ["grp", "id"]), ["grp", "id"])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in exact.collect()} == two
    assert table_changes(table(one), table(one), ["grp", "id"]).count() == 0
    assert table_changes(table({}), table({}), ["grp", "id"]).count() == 0


def test_volume_levels_against_exact_counts(spark, sf001):
    images = read_table(spark, sf001, "digit_images")
    clean = captures.clean_captures(images).withColumn("month", F.trunc("captured_at", "month"))
    levels, found = ["dataset", "split", "month"], {}
    for r in capture_volume(images).collect():
        found[r.level, r.dataset, r.split, r.month] = r
    seen = 0
    for level in range(4):
        groups = clean.groupBy(*levels[:level]).agg(
            F.count("*").alias("n"), F.count_distinct("writer_id").alias("w"), F.count_distinct("height", "width", "pixels").alias("i"))
        for r in groups.collect():
            got = found[(level, *(r[c] for c in levels[:level]), *[None] * (3 - level))]
            assert got.captures == r.n
            assert abs(got.writers - r.w) <= max(1, 0.05 * r.w) and abs(got.images - r.i) <= max(1, 0.05 * r.i)
            seen += 1
    assert seen == len(found)
    assert capture_volume(images.limit(0)).count() == 0


def sessions_of(rows) -> list[tuple]:
    """Sessions by sorting every writer's captures."""
    out = {}
    for _, dataset, split, position, writer, at, arrived in sorted(rows, key=lambda r: r[5]):
        if writer is None or arrived - at > timedelta(days=60):
            continue
        runs = out.setdefault(writer, [])
        if not runs or at - runs[-1][1] >= timedelta(hours=1):
            runs.append([at, at, set()])
        runs[-1][1] = at
        runs[-1][2].add((dataset, split.strip().lower(), position))
    return sorted((w, a, b, len(c)) for w, runs in out.items() for a, b, c in runs)
