"""A prefix trie over conversations: which openings they share, and what sharing saves.

Conversations become rows of turn ids and are dealt to range shards in the order of
their turns. A shard writes its rows as padded matrices, a band of columns at a time,
and sorts them with numpy's lexsort. Where a column differs from the row above, a node
starts there and at every deeper column, so OR-accumulated change masks mark all nodes.
A node's rows lie together, and reduceat adds them up at every depth.

Only nodes on the path of a shard's first or last row can have rows in other shards.
These are summed over shards; everything else is final within its shard.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace

BAND = 16
SHARD_TURNS = 1 << 18
NOTHING = hashlib.sha256(b"").hexdigest()
SUMS = ("depth", "conv_id", "n", "chars", "children", "leaves", "saved")
SUMS_SCHEMA = ", ".join(f"{name} long" for name in SUMS)
NODES = f"shard int, path binary, parent binary, {SUMS_SCHEMA}, parent_id long, ended binary, ends string"


def matrix(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
    """Turns ``first`` and following of each conversation, padded with 0."""
    place = np.arange(first, first + BAND)
    there = place < sizes[:, None]
    out = np.zeros(there.shape, ids.dtype)
    out[there] = ids[(starts[:, None] + place)[there]]
    return out


def in_order(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, conv_ids: np.ndarray) -> np.ndarray:
    """Rows in the order of their turns, then of conversation ids."""
    order = np.argsort(conv_ids, kind="stable")
    for first in range(sizes.max(initial=0) // BAND * BAND, -1, -BAND):
        columns = matrix(ids, starts[order], sizes[order], first)
        order = order[np.lexsort(columns.T[::-1])]
    return order


def shared_turns(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """With how many turns of the row above each row begins; -1 for the first one."""
    shared, apart = np.zeros(len(sizes), np.int64), np.zeros(max(0, len(sizes) - 1), bool)
    for first in range(0, sizes.max(initial=0), BAND):
        columns = matrix(ids, starts, sizes, first)
        changed = columns[1:] != columns[:-1]
        changed[:, 0] |= apart
        changed = np.logical_or.accumulate(changed, axis=1)
        shared[1:] += (~changed).sum(1)
        apart = changed[:, -1]
    shared[:1] = -1
    return shared


def path_keys(turns: np.ndarray) -> list[bytes]:
    """A digest of every prefix of a conversation, the empty one first."""
    digest, out = hashlib.blake2b(digest_size=16), []
    out.append(digest.digest())
    for turn in turns:
        digest.update(turn.tobytes())
        out.append(digest.digest())
    return out


def turn_ids(turns: np.ndarray) -> np.ndarray:
    """Numbers from 1 for turns given as two hashes each, in the order of these."""
    order, ids = np.lexsort(turns.T[::-1]), np.zeros(len(turns), np.int64)
    ids[order] = np.cumsum(np.r_[True, (turns[order][1:] != turns[order][:-1]).any(1)][:len(turns)])
    return ids


def nodes_of_shard(shard: int, turns: np.ndarray, chars: np.ndarray, sizes: np.ndarray, conv_ids: np.ndarray) -> pa.RecordBatch:
    """The nodes of some conversations, whose ``turns`` and ``chars`` lie on end. Nodes
    on the border, which have a path, leave out what other such nodes add to them."""
    ids, starts = turn_ids(turns), np.cumsum(sizes) - sizes
    order = in_order(ids, starts, sizes, conv_ids)
    starts, sizes, conv_ids = starts[order], sizes[order], conv_ids[order]
    shared, last = shared_turns(ids, starts, sizes), len(order) - 1
    borders = [path_keys(turns[starts[row]:starts[row] + sizes[row]]) for row in (0, last)]

    # Sums over what starts in each row, from the deepest nodes up.
    children, leaves, saved = (np.zeros(len(order), np.int64) for _ in range(3))
    levels = []
    for depth in range(sizes.max(), -1, -1):
        rows = np.flatnonzero(sizes >= depth)
        begin = np.flatnonzero(shared[rows] < depth)
        top, count = rows[begin], np.diff(np.r_[begin, len(rows)])
        border = (top == 0) | (top + count - 1 == last)
        text = chars[starts[top] + depth - 1] if depth else np.zeros(len(top), np.int64)
        below = np.add.reduceat(children[rows], begin)
        ending = np.add.reduceat((sizes[rows] == depth).astype(np.int64), begin)
        saved[top] += np.where(border, 0, (count - 1) * text)
        leaves[top] += ~border & (ending == count)
        levels.append({
            "depth": np.full(len(top), depth), "top": top, "n": count, "chars": text, "border": border, "ending": ending,
            "conv_id": np.minimum.reduceat(conv_ids[rows], begin), "children": below,
            "leaves": np.add.reduceat(leaves[rows], begin), "saved": np.add.reduceat(saved[rows], begin)})
        children[rows] = 0
        children[top] = ~border
    # The parent of a node is the last one of the level above that starts at or before it.
    for level, above in zip(levels, levels[1:]):
        at = np.searchsorted(above["top"], level["top"], side="right") - 1
        level |= {"parent_id": above["conv_id"][at], "parent_top": above["top"][at], "parent_border": above["border"][at]}
    levels[-1] |= {"parent_id": np.zeros(1, np.int64), "parent_top": np.zeros(1, np.int64), "parent_border": np.zeros(1, bool)}
    every = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}

    def keys(depth: np.ndarray, top: np.ndarray, there: np.ndarray) -> pa.Array:
        return pa.array([borders[t > 0][d] if ok else None for d, t, ok in zip(depth.tolist(), top.tolist(), there.tolist())], pa.binary())

    ended = [",".join(map(str, conv_ids[t:t + e].tolist())).encode() for t, e in zip(every["top"].tolist(), every["ending"].tolist())]
    border = every["border"].tolist()
    return pa.RecordBatch.from_pydict({
        "shard": pa.array(np.full(len(border), shard), pa.int32()), "path": keys(every["depth"], every["top"], every["border"]),
        "parent": keys(every["depth"] - 1, every["parent_top"], every["parent_border"]),
        **{name: pa.array(every[name], pa.int64()) for name in SUMS},
        "parent_id": pa.array(every["parent_id"], pa.int64(), mask=(every["depth"] == 0) | every["parent_border"]),
        "ended": pa.array([text if b else None for text, b in zip(ended, border)], pa.binary()),
        "ends": pa.array([None if b else hashlib.sha256(text).hexdigest() for text, b in zip(ended, border)], pa.string())})


def with_descendants(batches):
    """Border nodes, summed over shards, with what they add to the nodes above them.
    There are two paths a shard at most, so one task holds them all."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    path, parent = (table.column(c).to_pylist() for c in ("path", "parent"))
    number = {p: i for i, p in enumerate(path)}
    up = np.array([number.get(p, -1) for p in parent])
    depth, conv_id, n, chars, children, leaves, saved = (table.column(c).to_numpy().copy() for c in SUMS)
    np.add.at(children, up[up >= 0], 1)
    # What lies below in a shard's inside is counted already, at every depth.
    childless, shared = (children == 0).astype(np.int64), (n - 1) * chars
    for level in range(depth.max(), 0, -1):
        at = np.flatnonzero(depth == level)
        np.add.at(childless, up[at], childless[at])
        np.add.at(shared, up[at], shared[at])
    leaves += childless
    saved += shared
    columns = dict(zip(SUMS, map(pa.array, (depth, conv_id, n, chars, children, leaves, saved))))
    yield pa.RecordBatch.from_pydict({"path": pa.array(path, pa.binary()), **columns,
                                      "parent_id": pa.array(conv_id[up], mask=up < 0)})


def digests_of_ends(batches):
    """The digest of the ids that end at each border node, from parts in order. Parts
    stream through, as a popular conversation can end a large share of all rows."""
    path, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends": pa.array([digest.hexdigest()])})
    for batch in batches:
        for key, part in zip(batch.column("path").to_pylist(), batch.column("ended").to_pylist()):
            if key != path:
                if path is not None:
                    yield row()
                path, digest = key, hashlib.sha256(part)
            else:
                digest.update(b"," + part)
    if path is not None:
        yield row()


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations``, which have conv_id and turns, an array of structs
    with role and text. Other columns take no part.

    Every distinct sequence of first turns is a node, from the empty one at depth 0.
    One row a node: conv_id, the smallest of its conversations; depth; parent_conv_id,
    that of the node above; n_convs; n_children; n_leaves, the childless nodes at or
    below it; saved_tokens, the characters of last turns that a shared prefix holds once
    instead of once a conversation, at or below it; ends_sha256, the SHA-256 of the ids,
    in order and joined by commas, of the conversations that end at it.

    Null roles, texts and turns are empty, and null arrays have no turns. Rows that
    repeat an id count one by one; rows without one take no part. An empty table has no
    nodes. Turns are compared by 128 bits of hashes.
    """
    work = Workspace(spark)
    part = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    hashes = lambda t: F.array(F.xxhash64(part(t, "role"), part(t, "text")), F.xxhash64(part(t, "text"), part(t, "role")))
    rows = work.store("rows", conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce("turns", F.array()).alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", hashes)).alias("turns"),
        F.transform("turns", lambda t: F.length(part(t, "text"))).alias("chars")))
    count = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0

    def shard(batches):
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            turns, chars = (table.column(c).combine_chunks() for c in ("turns", "chars"))
            sizes = np.diff(chars.offsets.to_numpy())
            yield nodes_of_shard(TaskContext.get().partitionId(), turns.flatten().to_numpy().reshape(-1, 2),
                                 chars.flatten().to_numpy().astype(np.int64), sizes.astype(np.int64), table.column("conv_id").to_numpy())

    dealt = rows.repartitionByRange(count // SHARD_TURNS + 1, "turns", "conv_id")
    found = work.store("nodes", dealt.mapInArrow(shard, NODES))
    border = found.where("path is not null")
    sums = border.groupBy("path").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) if c != "chars" else F.first(c).alias(c) for c in SUMS[2:]))
    whole = sums.coalesce(1).mapInArrow(with_descendants, f"path binary, {SUMS_SCHEMA}, parent_id long")
    ends = border.where("length(ended) > 0").select("path", "shard", "ended").repartition("path").sortWithinPartitions(
        "path", "shard").mapInArrow(digests_of_ends, "path binary, ends string")
    whole = work.store("border", whole.join(ends, "path", "left").withColumn("ends", F.coalesce("ends", F.lit(NOTHING))))
    above = whole.select(F.col("path").alias("parent"), F.col("conv_id").alias("border_id"))
    inner = found.where("path is null").join(above, "parent", "left").withColumn("parent_id", F.coalesce("parent_id", "border_id"))
    columns = [*SUMS, "parent_id", "ends"]
    return inner.select(*columns).unionByName(whole.select(*columns)).select(
        "conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"))
