"""Near duplicates by SimHash, found with vantage-point trees.

A document's fingerprint takes, bit by bit, the majority of its shingles' hashes.
Documents are linked if their fingerprints differ in few bits. Fingerprints are
parted by their Hamming distance to vantage points: what lies near one and what lies
far from it go to different shards. By the triangle inequality only fingerprints
close to the border can have a partner beyond it, and these visit the other shard
too. A shard is searched in the same way until few pairs are left to compare.

Distances between random fingerprints hardly vary, so over all bits nearly everything
would lie close to a border. The bits are therefore cut into bands with a tree each:
two fingerprints within ``most`` bits differ by ``most // bands`` or fewer in some
band, and borders are as narrow as that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from inkshard.llm import hashing
from inkshard.llm.components import connected_components
from inkshard.llm.corpus import Workspace, extend, extended, slices, text_bytes
from inkshard.session import read_table

WORDS = 4
SEED = 42
BANDS = 3
SLICE = 1 << 20
SAMPLE = 1 << 15
SHARD = 1 << 17
PAIRS = 1 << 18
DEEPEST = 40
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_hashes(text: bytes) -> list[int]:
    """XXH64 of every run of four words, repeats included; of all words if fewer."""
    from xxhash import xxh64_intdigest

    words = text.translate(LOWER).split()
    if not words:
        return []
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    joined, starts = b" ".join(words), [0, *ends]
    return [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[min(WORDS, len(words)) - 1:])]


def majorities(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each of the groups of ``sizes`` hashes on end, the bits that are set in over
    half of them; an empty group has none."""
    out, ends = np.zeros(len(sizes), np.uint64), np.cumsum(sizes)
    for bit in range(64):
        before = np.r_[0, np.cumsum(hashes >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]
        set_in = before[ends] - before[ends - sizes]
        out |= (2 * set_in > sizes).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with the long column fingerprint, whose 64 bits are the SimHash of the
    text's four-word shingles in lower case. Null texts and texts without words have 0."""

    def run(batches):
        for batch in batches:
            for rows in slices(batch, "text", SLICE):
                data, offsets = text_bytes(rows.column("text"))
                hashes = [shingle_hashes(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
                sizes = np.array([len(h) for h in hashes], np.int64)
                found = majorities(np.array([x for h in hashes for x in h], np.uint64), sizes)
                yield extend(rows, fingerprint=pa.array(found.view(np.int64)))

    return docs.mapInArrow(run, extended(docs, StructField("fingerprint", LongType())))


def distances(points: np.ndarray, other, mask: np.uint64) -> np.ndarray:
    return np.bitwise_count((points ^ other) & mask)


def band_masks(bands: int) -> list[np.uint64]:
    """The bits of each band; bits are dealt in turn."""
    return [np.uint64(sum(1 << bit for bit in range(band, 64, bands))) for band in range(bands)]


def parted(points: np.ndarray, own: np.ndarray, vantage, border: int, mask: np.uint64, reach: int):
    """The two sides of a border around a vantage point, as places in ``points`` and
    whether each lives there (``own``) or visits. Points inside visit the outside if a
    partner can lie there; guests may have to visit both sides."""
    far = distances(points, vantage, mask)
    inside = np.flatnonzero(np.where(own, far <= border, far <= border + reach))
    outside = np.flatnonzero(far > border - reach)
    return (inside, own[inside]), (outside, own[outside] & (far[outside] > border))


def grown(sample: np.ndarray, mask: np.uint64, leaf: int, depth: int = 0) -> tuple | None:
    """A tree (vantage point, border, inside, outside) whose leaves (None) hold at most
    ``leaf`` fingerprints of the sample, if distances tell them apart."""
    if len(sample) <= leaf or depth == DEEPEST:
        return None
    vantage = sample[depth % len(sample)]
    far = distances(sample, vantage, mask)
    border = int(np.median(far))
    border -= int(border == far.max())
    if border < far.min():
        return None
    inside = far <= border
    return (vantage, border, grown(sample[inside], mask, leaf, depth + 1), grown(sample[~inside], mask, leaf, depth + 1))


def shards_of(tree: tuple | None, points: np.ndarray, mask: np.uint64, reach: int) -> Iterator[tuple]:
    """(shard, places in ``points``, whether they live there) for every leaf."""
    todo = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, number, at, own = todo.pop()
        if not len(at):
            continue
        if node is None:
            yield number, at, own
            continue
        sides = parted(points[at], own, node[0], node[1], mask, reach)
        todo += [(node[2 + i], 2 * number + i, at[side], lives) for i, (side, lives) in enumerate(sides)]


def close_pairs(points: np.ndarray, own: np.ndarray, mask: np.uint64, reach: int, most: int) -> Iterator[tuple]:
    """Places (a, b) in ``points`` of all pairs that differ in at most ``most`` bits and
    of which one at least lives in this shard, in portions of bounded size."""
    todo = [(np.arange(len(points)), own, 0)]
    while todo:
        at, lives, depth = todo.pop()
        homes = at[lives]
        if len(homes) == 0 or len(at) < 2:
            continue
        if len(homes) * len(at) > PAIRS and depth < DEEPEST:
            vantage = points[homes[(depth * 7919) % len(homes)]]
            far = distances(points[homes], vantage, mask)
            border = int(np.median(far))
            border -= int(border == far.max())
            if border >= far.min():
                sides = parted(points[at], lives, vantage, border, mask, reach)
                if max(len(side) for side, _ in sides) < len(at):
                    todo += [(at[side], own_side, depth + 1) for side, own_side in sides]
                    continue
        step = max(1, PAIRS // len(at))
        for i in range(0, len(homes), step):
            part = homes[i:i + step]
            a, b = np.nonzero(np.bitwise_count(points[part][:, None] ^ points[at]) <= most)
            a, b = part[a], at[b]
            yield a[a != b], b[a != b]


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root``, which leads every place to the least one of its group, with the groups
    of all pairs (a, b) joined."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        root = root.copy()
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def simhash_groups(spark: SparkSession, docs: DataFrame, most: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id,
    text; other columns take no part).

    Documents are linked if their fingerprints differ in at most ``most`` bits.
    component_id is the smallest doc_id that links lead to, the own one included; it is
    null if no row of the group has an id. Texts without words share the fingerprint 0.
    Repeated rows and ids each keep their row. Equal fingerprints count once in the
    search, and a shard passes on one link for each of its fingerprints instead of all
    pairs, so large groups of copies cost no more than their distinct fingerprints.
    The trees are grown from a sample of fingerprints; every one is then searched.
    """
    work = Workspace(spark)
    rows = work.store("fingerprints", fingerprints(docs.select(F.col("doc_id").cast("long"), "text")).drop("text"))
    nodes = work.store("nodes", rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    count = nodes.count()
    share = min(1.0, SAMPLE / max(1, count))
    sample = nodes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < share * (1 << 20)).select("fingerprint")
    sample = np.sort(np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64))
    np.random.default_rng(SEED).shuffle(sample)
    reach, masks = most // BANDS, band_masks(BANDS)
    leaf = max(1, int(SHARD * share))
    trees = spark.sparkContext.broadcast([grown(sample, mask, leaf) for mask in masks])

    def deal(batches):
        for batch in batches:
            points = batch.column("fingerprint").to_numpy().view(np.uint64)
            for band, mask in enumerate(masks):
                for shard, at, own in shards_of(trees.value[band], points, mask, reach):
                    for lives in (True, False):
                        part = points[at[own == lives]]
                        if len(part):
                            yield pa.RecordBatch.from_pydict({
                                "band": pa.array([band], pa.int32()), "shard": pa.array([shard], pa.int64()),
                                "lives": pa.array([lives]), "points": pa.array([part.tobytes()], pa.binary())})

    def search(key, table):
        parts = [np.frombuffer(p.as_buffer(), np.uint64) for p in table.column("points")]
        own = np.repeat(np.array(table.column("lives").to_pylist(), bool), [len(p) for p in parts])
        points = np.concatenate(parts)
        root, held, size = np.arange(len(points)), [], 0
        for a, b in close_pairs(points, own, masks[key[0].as_py()], reach, most):
            held.append((a, b))
            size += len(a)
            if size > len(points) + PAIRS:
                root, held, size = joined(root, *map(np.concatenate, zip(*held))), [], 0
        if held:
            root = joined(root, *map(np.concatenate, zip(*held)))
        at = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(points[root[at]].view(np.int64)), "b": pa.array(points[at].view(np.int64))})

    dealt = nodes.select("fingerprint").mapInArrow(deal, "band int, shard long, lives boolean, points binary")
    links = work.store("links", dealt.groupBy("band", "shard").applyInArrow(search, "a long, b long").distinct())
    roots = connected_components(work, "groups", links).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    found = placed.join(least, "root").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal digits and its group."""
    groups = simhash_groups(spark, read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
