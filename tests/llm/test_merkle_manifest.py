"""The Merkle manifest against a plain recursive one, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from inkshard.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def H(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[i] is None else str(row[i]) for i in (0, 3, 2, 4, 1)]
    return H(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, str]]]]:
    """The root, and for each node its siblings with the side they stand on."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            if place ^ 1 < len(nodes):
                paths[i].append(nodes[place ^ 1])
            at[i] = place // 2
        nodes = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf(row), row[0]))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x[1] for x in sorted(groups[g], key=lambda x: x[:2])]) for g in names]
    root, above = tree([t[0] for t in trees])
    return sorted(((key, own, H(*(path + up)), subroot, root) for g, (subroot, paths), up in zip(names, trees, above)
                   for (_, own, key), path in zip(sorted(groups[g], key=lambda x: x[:2]), paths)), key=repr)


def rows(unique: bool):
    rnd = random.Random(4)
    ids = rnd.sample(range(-50, 200), 80) + rnd.sample(range(10**6), 40) + [2**62, -2**62, 2**40]
    if not unique:
        ids += ids[:9] + [None] * 5
    out = [(i, rnd.choice(["", "é\n", None, "text"]), rnd.choice(["en", "en", "en", "de", None, "é", ""]), None, rnd.choice([None, 4]), "x") for i in ids]
    return out + [(7_777, "alone", "xx", "s", 5, None)] + ([] if unique else out[-3:])


@pytest.mark.parametrize("unique", [True, False])
def test_manifest(spark, monkeypatch, unique):
    monkeypatch.setattr(merkle_manifest, "SLOT_BITS", 3)
    data = rows(unique)
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("another digest"))
    own = merkle_manifest.leaf_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    found = merkle_manifest.manifest(spark, spark.createDataFrame(data, SCHEMA), received=F.coalesce(changed, own))
    found = merkle_manifest.checked(found).collect()
    assert sorted(((r.doc_id, r.leaf, r.proof_sha256, r.subroot, r.root) for r in found), key=repr) == expected(data)
    assert all((r.folded_root == r.root) == (r.doc_id is None or r.doc_id % 5 != 0) for r in found)


def test_small_tables(spark):
    one = spark.createDataFrame([(None, None, None, None, None, None)], SCHEMA)
    found = merkle_manifest.checked(merkle_manifest.manifest(spark, one)).collect()
    assert [(r.leaf, r.root, r.folded_root, r.proof_sha256) for r in found] == [(H("-----"),) * 3 + (H(""),)]
    assert merkle_manifest.checked(merkle_manifest.manifest(spark, one.where("false"))).count() == 0
