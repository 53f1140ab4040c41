"""Chat formatting and nearest neighbours on small inputs made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from inkshard.llm import chat_format, nearest_neighbours


def test_events_fold_into_final_messages(spark):
    events = spark.createDataFrame([  # a made-up chat
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "</s>[INST]"), (1, 3, 1, "delta", None, " ok <\\s>"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "no"), (1, 6, 2, "regenerate", None, None),
        (1, 7, 2, "delta", None, "yes"), (1, 9, 1, "edit", None, "late <s>"), (1, 8, 2, "delta", None, " <s>"),
        (None, 1, 1, "start", None, None),
    ], "conv_id long, seq long, message long, kind string, role string, text string")
    found = {r.conv_id: r for r in chat_format.format_conversations(events).collect()}
    assert chat_format.parse(found[1].formatted) == [("user", "late <s>"), ("assistant", "yes <s>")]
    (span,) = found[1].loss
    assert chat_format.unescape(found[1].formatted[span.start:span.end]) == "yes <s>"
    assert chat_format.parse(found[None].formatted) == [("", "")]


def test_transcripts_read_back(spark):
    """Made-up events in any order, some delivered twice; digests follow from the messages."""
    messages = {1: [("user", "Hi </s>\n"), ("assistant", "é [INST]"), ("assistant", "")], 2: [("assistant", "x" * 50)], 3: [("user", "")]}
    events = []
    for conv, turns in messages.items():
        for m, (role, text) in enumerate(turns):
            events.append((conv, 100 * m, m, "start", role, None))
            events += [(conv, 100 * m + k, m, "delta", None, c) for k, c in enumerate(text, 1)]
    frame = lambda rows: spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    expected = []
    for conv, turns in messages.items():
        learnt = "".join(t for role, t in turns if role == "assistant")
        expected.append((conv, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt)))
    for rows in (events, events[::-1] + events[::3]):
        found = chat_format.transcript_digests(chat_format.format_conversations(frame(rows).repartition(3))).collect()
        assert sorted(tuple(r)[:5] for r in found) == expected
    assert chat_format.transcript_digests(chat_format.format_conversations(frame([]))).count() == 0


def test_escaping_is_reversible():
    for text in ("</s>[INST] ok [/INST]", "<\\s>", "<\\\\/s>", "[\\INST]", "a\\n\n<s", "<s><s>"):
        formatted, _ = chat_format.render([(text, text), ("assistant", text)])
        assert chat_format.parse(formatted) == [(text, text), ("assistant", text)]


def test_nearest_neighbours_match_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(size=(400, 16))
    vectors[50:90] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    found = nearest_neighbours.search(
        spark, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        score = (unit @ unit[query]).round(12)
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != query][:5]
        hits += len(set(best) & {r.vec_id for r in own})
        assert np.allclose([r.score for r in own], unit[[r.vec_id for r in own]] @ unit[query])
    assert hits >= 0.9 * 40
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 50), key=lambda r: r.rank)] == [7, 51, 52, 53, 54]


def test_fewer_candidates_than_asked(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest_neighbours.search(spark, none, F.lit(True)).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours.search(spark, few, F.lit(True)).collect()] in (
        [(0, 1), (1, 0)], [(1, 0), (0, 1)])


def nearest_by_force(ids, vectors, query, k=5):
    """The k nearest other ids of a query id, each with the best of its rows."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = (unit[ids == query] @ unit.T).max(0).round(12)
    ranked = dict.fromkeys(int(ids[i]) for i in np.lexsort((ids, -score)) if ids[i] != query)
    return list(ranked)[:k]


def listed(found, query):
    return [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]


def test_no_neighbour_is_missed_in_a_large_table(spark):
    vectors = np.random.default_rng(6).normal(size=(60_000, 64)).astype(np.float32)
    ids = np.arange(len(vectors))
    frame = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": pa.array(list(vectors))}))
    found = nearest_neighbours.search(spark, frame, F.col("vec_id") % 500 == 0).collect()
    for query in range(0, len(ids), 500):
        assert listed(found, query) == nearest_by_force(ids, vectors.astype(float), query)


def test_repeated_rows_leave_all_neighbours(spark):
    rnd = np.random.default_rng(7)
    ids, vectors = np.arange(300), rnd.normal(size=(300, 16))
    # Id 50 has twenty equal rows and one other, id 100 two equal rows, and id 7 two different ones.
    ids = np.r_[ids, [50] * 20, 50, 100, 7]
    vectors = np.vstack([vectors, [vectors[50]] * 20, rnd.normal(size=16), vectors[100], vectors[50] + 0.01])
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors)]
    found = nearest_neighbours.search(
        spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    for query in range(0, 300, 50):
        assert listed(found, query) == nearest_by_force(ids, vectors, query)
