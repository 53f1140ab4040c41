"""SimHash groups against brute force, on texts and fingerprints made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from inkshard.llm import simhash


def fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(points: list[int], most: int) -> list[int]:
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j, b in enumerate(points[:i]):
            if (a ^ b).bit_count() <= most and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


def test_groups_of_documents(spark):
    rnd = random.Random(5)
    prose = lambda n: ["".join(rnd.choices("abcdé", k=5)) for _ in range(n)]
    base = prose(400)
    edited = [" ".join(w if rnd.random() > 0.003 else prose(1)[0] for w in base) for _ in range(40)]
    texts = [None, "", " \n", "One", "one", "a b c", "a b c d", *edited, *edited[:5], *(" ".join(prose(30)) for _ in range(60))]
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash.simhash_groups(spark, docs).collect()
    points = [fingerprint(t) for t in texts]
    group = groups(points, 4)
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = [(r[0], p, least[g]) for r, p, g in zip(rows, points, group)]
    assert 3 < len(set(group)) < len(texts)
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_groups(spark, docs).count() == 0


@pytest.mark.parametrize("most", [2, 4, 7])
def test_shards_find_every_close_pair(monkeypatch, most):
    """Random and crowded fingerprints, dealt to many small shards that are split further."""
    monkeypatch.setattr(simhash, "PAIRS", 200)
    rnd = np.random.default_rng(most)
    points = rnd.integers(0, 2**63, 1500, np.uint64)
    crowd = points[0] ^ (np.uint64(1) << rnd.integers(0, 64, 400, np.uint64)) ^ (np.uint64(1) << rnd.integers(0, 64, 400, np.uint64))
    points = np.unique(np.r_[points, crowd, points[:300] ^ np.uint64(0b1010011)])
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= most)
    expected = {(x, y) for x, y in zip(a.tolist(), b.tolist()) if x < y}
    found, reach = set(), most // simhash.BANDS
    for mask in simhash.band_masks(simhash.BANDS):
        tree = simhash.grown(rnd.permutation(points)[:500], mask, 20)
        homes = np.zeros(len(points), int)
        for _, at, own in simhash.shards_of(tree, points, mask, reach):
            homes[at[own]] += 1
            for x, y in simhash.close_pairs(points[at], own, mask, reach, most):
                found |= {(min(p), max(p)) for p in zip(at[x].tolist(), at[y].tolist())}
        assert (homes == 1).all()
    assert found == expected
