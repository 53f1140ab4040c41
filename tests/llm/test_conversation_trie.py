"""The conversation trie against brute force, on chats made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from inkshard.llm import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def trie(rows):
    members = {}
    for conv_id, turns, _ in rows:
        if conv_id is not None:
            turns = tuple((r or "", t or "") for r, t in turns or [])
            for depth in range(len(turns) + 1):
                members.setdefault(turns[:depth], []).append((conv_id, len(turns) == depth))
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        childless = lambda m: not any(len(x) == len(m) + 1 and x[:len(m)] == m for x in below)
        ends = ",".join(str(c) for c, ended in sorted(convs) if ended)
        out.append((min(convs)[0], len(node), min(members[node[:-1]])[0] if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in below), sum(map(childless, below)),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("shard_turns", [1 << 18, 40])
def test_trie(spark, monkeypatch, shard_turns):
    """Chats that share openings, end early, repeat, are long, empty or without an id;
    in one shard and in many."""
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    rnd = random.Random(2)
    turn = lambda: (rnd.choice(["user", "bot", None]), rnd.choice(["hi", "é漢", "", None]))
    popular = [("user", "hello"), ("bot", "how can I help?")]
    rows = [(i, [turn() for _ in range(rnd.randint(0, 6))], "x") for i in range(60)]
    rows += [(100 + i, popular + [turn() for _ in range(rnd.randint(0, 2))], None) for i in range(50)]
    rows += [(rnd.randint(0, 200), popular * 20 + [turn()], None) for _ in range(4)] + [(None, popular, None), (7, None, None), (-3, [], None)]
    rnd.shuffle(rows)
    found = conversation_trie.prefix_trie(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == trie(rows)


def test_empty_table(spark):
    assert conversation_trie.prefix_trie(spark, spark.createDataFrame([], SCHEMA)).count() == 0
