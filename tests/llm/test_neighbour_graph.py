"""Search through the neighbour graph against exact search, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from inkshard.llm import nearest_neighbours, neighbour_graph

SCHEMA = "vec_id long, embedding array<double>"


def listed(found) -> dict[int, list]:
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(out.setdefault(r.query_id, [])) + 1
        out[r.query_id].append((r.vec_id, round(r.score, 12)))
    return out


def test_recall_on_scattered_and_crowded_vectors(spark):
    rnd = np.random.default_rng(11)
    centres = rnd.normal(size=(20, 32))
    vectors = np.vstack([rnd.normal(size=(4000, 32)), centres[rnd.integers(0, 20, 4000)] + 0.1 * rnd.normal(size=(4000, 32))])
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(8000), "embedding": pa.array(list(vectors))}))
    exact = listed(nearest_neighbours.search(spark, frame, F.col("vec_id") % 50 == 0))
    found = listed(neighbour_graph.search(spark, frame, F.col("vec_id") % 50 == 0))
    assert found.keys() == exact.keys() and all(len(x) == 5 for x in found.values())
    hits = [len(set(found[q]) & set(exact[q])) for q in exact]
    assert sum(hits) >= 0.95 * 5 * len(exact)


def test_repeated_ids_equal_vectors_and_odd_rows(spark):
    rnd = np.random.default_rng(12)
    vectors = rnd.normal(size=(300, 16))
    vectors[100:200] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[50]] * 20 + [rows[150], (50, rnd.normal(size=16).tolist()), (7, vectors[50].tolist())]
    rows += [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [None] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("an extra column"))
    queries = F.col("vec_id") % 50 == 0
    assert listed(neighbour_graph.search(spark, frame, queries)) == listed(nearest_neighbours.search(spark, frame.drop("score"), queries))


def test_small_and_empty_tables(spark):
    table = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    find = lambda frame: listed(neighbour_graph.search(spark, frame, F.lit(True)))
    assert find(table()) == {} and find(table((1, [1.0, 0.0]))) == {}
    assert find(table((0, [1.0, 0.0]), (1, [0.0, 1.0]))) == {0: [(1, 0.0)], 1: [(0, 0.0)]}
    with pytest.raises(ValueError, match="components"):
        find(table((0, [1.0, 0.0]), (1, [1.0])))
