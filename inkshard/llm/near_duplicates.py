"""Groups of documents with nearly the same word shingles.

Parity sketches: every shingle flips one bit of a wide sketch, so two sketches
differ in at most as many bits as the sets differ in shingles. Sets of known sizes
that are similar enough differ in few shingles; cut into more blocks than that, their
sketches must agree on a block. Documents of like size therefore meet by the digests
of their blocks. Each needs only its rarest blocks for this, so that passages which
many documents share bring none together. Candidates are then compared exactly.

Many documents can still share a block without being similar. All that share one are
first compared with a single document, the block's first. Similar pairs that this does
not connect have a member outside the first one's component, so only such members meet
the others: once for each first document, however many blocks it stands for, and only
if their sketches differ in few enough bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from inkshard.llm import hashing
from inkshard.llm.components import connected_components
from inkshard.llm.corpus import (
    BUCKETED, Workspace, answer, bucket_count, each_chunk, exchange, extend, extended, pack, scatter, slices, text_bytes,
    unpack_columns, with_answers,
)
from inkshard.session import read_table

WORDS = 5
SMALL_BAND = 64
SLICE = 1 << 20
SKETCH_BITS = 1024
SLOT = 512
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted fingerprints. A text with
    fewer words than a shingle has one, of all its words; one without words none."""
    out = []
    for rows in slices(batch, "text", SLICE):
        data, offsets = text_bytes(rows.column("text"))
        items, bounds = hashing.words(LOWER[data], offsets)
        runs = hashing.sequences(items, WORDS)
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= WORDS:
                out.append(np.unique(runs[a:b - WORDS + 1]))
            else:
                out.append(hashing.sequences(items[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0])
    return out


def sets_at(batch: pa.RecordBatch, rows: list[int]) -> list[np.ndarray]:
    return shingle_sets(batch.take(pa.array(rows, pa.int64())))


def fingerprint(shingles: np.ndarray) -> np.int64:
    """One number for a whole set."""
    return hashing.mix(np.array([np.add.reduce(hashing.mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch in which every shingle flips one bit. Two sketches differ in as many bits
    as the sets differ in shingles, or fewer where two of these flip the same bit. There
    are two to four bits a shingle, so that this is seldom the case."""
    bits = max(SKETCH_BITS, 2 << (len(shingles) - 1).bit_length()) if len(shingles) else SKETCH_BITS
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def differing_bits(x: Column, y: Column) -> Column:
    """In how many bits two sketches differ. One may be twice as wide as the other; its
    halves on top of each other are its set's sketch of half the width."""
    width = F.least(F.size(x), F.size(y))
    fold = lambda s: F.when(F.size(s) > width, F.zip_with(
        F.slice(s, 1, width), F.slice(s, width + 1, width), lambda a, b: a.bitwiseXOR(b))).otherwise(s)
    bits = F.zip_with(fold(x), fold(y), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(bits, F.lit(0), lambda a, b: a + b)


def packed_set(shingles: np.ndarray) -> bytes:
    """The upper 40 bits of each shingle, which suffice to compare two sets."""
    return np.ascontiguousarray(shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def block_digests(shingles: np.ndarray):
    """For each size band in which a set can meet a similar one: the digests of its
    sketch's blocks that have a bit set, their places and how many of them it needs.

    The set of n shingles and one of m are similar (0.8) if they differ in at most
    (n + m) / 9. Blocks are half of the band's largest size, far more than that
    even when some stay empty; in small bands every shingle has its own.
    """
    n = len(shingles)
    for band in {(n - 1).bit_length(), (5 * n // 4 - 1).bit_length()}:
        most = 1 << band
        blocks = most // 2 if most > SMALL_BAND else 1 << 30
        block = (shingles >> np.uint64(33)) * np.uint64(blocks) >> np.uint64(31)  # keeps the order of shingles
        start = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        bits = np.bitwise_xor.reduceat(hashing.mix(shingles), start)
        yield (hashing.mix(bits + block[start] * np.uint64(hashing.BASE) + np.uint64(band)), block[start],
               (n + min(most, 5 * n // 4)) // 9 + 1)


def shared_blocks(chunks: DataFrame, buckets: int) -> DataFrame:
    """The digests of blocks that several sets have, with the number of these sets, for
    each chunk that has them. Of ``chunks``, the rows named in their parts count."""

    def offer(chunk, batch, rows):
        digests = [d for s in sets_at(batch, rows) if len(s) for d, _, _ in block_digests(s)]
        if digests:
            digests = np.concatenate(digests)
            yield from scatter(chunk, digests, buckets, digests)

    def count(chunks, digests):
        order = np.argsort(digests, kind="stable")
        digests, chunks = digests[order], chunks[order]
        start = np.flatnonzero(np.r_[True, digests[1:] != digests[:-1]])
        size = np.diff(np.r_[start, len(digests)])
        told = np.repeat(size > 1, size)
        told[1:] &= (digests[1:] != digests[:-1]) | (chunks[1:] != chunks[:-1])
        yield from answer(chunks[told], digests[told], np.repeat(size, size)[told].astype(np.uint32))

    return exchange(each_chunk(chunks, offer, BUCKETED), buckets, (np.uint64,), count)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with n_shingles, component_id and first_of_group.

    Two documents are linked if their sets of five-word shingles, in lower case,
    have a Jaccard similarity of 0.8 or more. component_id is the smallest doc_id
    that links lead to; first_of_group marks one row of each group, the one with
    that id. Texts without words, null ones too, are groups of their own. Equal texts
    are always linked, also under one doc_id.
    """
    work = Workspace(spark)
    buckets = bucket_count(spark, docs)
    chunks = work.store("chunks", pack(docs), bucket_by="chunk")

    def describe(chunk, batch):
        sets = shingle_sets(batch)
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array(np.full(len(sets), chunk)), "row": pa.array(np.arange(len(sets))),
            "doc_id": batch.column("doc_id").cast(pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
            "node": pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
            "sketch": pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))})

    nodes = work.store("nodes", each_chunk(chunks, describe, "chunk long, row long, doc_id long, n long, node long, sketch array<long>"))

    # Equal sets meet by their fingerprint; the first row with each stands for all.
    chosen = with_answers(chunks, work.store("chosen", nodes.where("node is not null").groupBy("node").agg(
        F.min(F.struct("chunk", "row")).alias("at")).select("at.chunk", F.col("at.row").alias("part"))))
    often = work.store("often", shared_blocks(chosen, buckets))

    def send(chunk, batch, rows, parts):
        """The rarest blocks of each set, without those that no other set has."""
        known, times = (np.concatenate(c) for c in zip(*(unpack_columns(p, np.uint64, np.uint32) for p in parts)))
        order, sent = np.argsort(known), []
        known, times = known[order], times[order]
        for shingles in sets_at(batch, rows):
            for digests, _, needed in block_digests(shingles):
                at = np.minimum(np.searchsorted(known, digests), len(known) - 1)
                often = np.where(known[at] == digests, times[at], 1).astype(np.uint32)
                rarest = np.lexsort((digests, often))[:needed]
                met = often[rarest] > 1
                every = lambda value, dtype: np.full(met.sum(), value, dtype)
                sent.append((digests[rarest][met], every(fingerprint(shingles), np.int64),
                             every(-np.log(often[rarest]).mean(), np.float32)))
        columns = [np.concatenate(c) for c in zip(*sent)]
        yield from scatter(chunk, columns[0], buckets, *columns)

    def meet(_, keys, nodes, rarity):
        """Members of every block that several sets share, each with the block's first:
        the one with the most common content, which edited copies are most likely
        similar to."""
        order = np.lexsort((nodes, rarity, keys))
        keys, nodes = keys[order], nodes[order]
        start = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        first = np.repeat(nodes[start], np.diff(np.r_[start, len(keys)]))
        order = np.lexsort((nodes, first))
        first, nodes = first[order], nodes[order]
        told = (first != nodes) & np.r_[True, (first[1:] != first[:-1]) | (nodes[1:] != nodes[:-1])]
        yield pa.RecordBatch.from_pydict({"first": pa.array(first[told]), "node": pa.array(nodes[told])})

    asked = with_answers(chosen.withColumnRenamed("parts", "rows"), often).where("parts is not null")
    sent = each_chunk(asked, send, BUCKETED)
    shared = work.store("shared", exchange(
        sent, buckets, (np.uint64, np.int64, np.float32), meet, "first long, node long").distinct())

    work.drop("chosen", "often")

    known = nodes.where("node is not null").groupBy("node").agg(F.min(F.struct("chunk", "row", "n", "sketch")).alias("at"))

    def near(x: str, y: str) -> Column:
        """Whether two sets may be similar, by their sizes and sketches."""
        n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
        return (5 * n >= 4 * m) & (5 * m >= 4 * n) & (
            9 * differing_bits(F.col(f"{x}.sketch"), F.col(f"{y}.sketch")) <= n + m)

    def alike(name: str, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sets are similar, of those that ``near`` leaves. They are
        compared exactly, where b's text lies. A set travels once to every chunk that asks
        for it, however many pairs it is in there."""
        pairs = work.store(f"{name}_pairs", pairs.select(
            "a", "b", F.struct("at_a.chunk", "at_a.row").alias("from"), F.struct("at_b.chunk", "at_b.row").alias("to")))
        wanted = pairs.select("from.chunk", F.struct("from.row", F.col("a").alias("node")).alias("part")).distinct()

        def sets_of(chunk, batch, parts):
            if parts:
                sets = shingle_sets(batch.take(pa.array([p["row"] for p in parts])))
                yield pa.RecordBatch.from_pydict({"a": pa.array([p["node"] for p in parts], pa.int64()),
                                                  "shingles": pa.array([packed_set(s) for s in sets], pa.binary())})

        sets = each_chunk(with_answers(chunks, wanted), sets_of, "a long, shingles binary")
        none = lambda kind: F.lit(None).cast(kind)
        sent = pairs.select("a", "to.chunk").distinct().join(sets, "a").select("chunk", F.struct(
            "a", none("long").alias("b"), none("long").alias("row"), "shingles").alias("part"))
        asked = pairs.select("to.chunk", F.struct("a", "b", "to.row", none("binary").alias("shingles")).alias("part"))

        def compare(chunk, batch, parts):
            far = {p["a"]: unpacked_set(p["shingles"]) for p in parts if p["b"] is None}
            parts = sorted((p for p in parts if p["b"] is not None), key=lambda p: p["row"])
            rows = sorted({p["row"] for p in parts})
            own, found = dict(zip(rows, shingle_sets(batch.take(pa.array(rows, pa.int64()))))), []
            for p in parts:
                x, y = own[p["row"]] >> np.uint64(24), far[p["a"]]
                common = int(np.isin(x, y).sum())
                if 100 * common >= 80 * (len(x) + len(y) - common):
                    found.append((p["a"], p["b"]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

        return work.store(f"{name}_links", each_chunk(with_answers(chunks, sent.unionByName(asked)), compare, "a long, b long"))

    side = lambda c: known.select(F.col("node").alias(c), F.col("at").alias(f"at_{c}"))
    links = alike("first", shared.toDF("a", "b").join(side("a"), "a").join(side("b"), "b").where(near("at_a", "at_b")))
    roots = connected_components(work, "early", links)

    # Whoever is not in the first one's component meets the others that share a block
    # with it. Large groups lie in slots, so that no task has all of one.
    root = lambda c: roots.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root"))
    placed = shared.join(root("first"), "first", "left").join(root("node"), "node", "left").select(
        "first", "node", F.coalesce("node_root", "node").alias("root"),
        (F.coalesce("node_root", "node") != F.coalesce("first_root", "first")).alias("outside"))
    groups = placed.groupBy("first").agg(F.count(F.lit(1)).alias("members"), F.bool_or("outside").alias("mixed")).where(
        "mixed and members > 1").select("first", F.ceil(F.col("members") / SLOT).cast("int").alias("slots"))
    placed = work.store("placed", placed.join(groups, "first").join(known, "node"))
    outside = placed.where("outside").withColumn("slot", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)))
    others = placed.withColumn("slot", F.expr("cast(pmod(node, slots) as int)"))
    across = outside.alias("x").join(others.alias("y"), ["first", "slot"]).where(
        "x.root <> y.root and (x.node < y.node or not y.outside)").where(near("x.at", "y.at")).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.at").alias("at_a"), F.col("y.at").alias("at_b"))
    links = links.unionByName(alike("across", across.dropDuplicates(["a", "b"])))
    roots = connected_components(work, "final", links)
    work.drop("shared", "placed", "first_pairs", "first_links", "across_pairs", "across_links")

    placed = nodes.drop("sketch").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "chunk", "row")
    groups = placed.where("root is not null").groupBy("root").agg(F.min(place).alias("least"))
    placed = placed.join(groups, "root", "left").withColumn("least", F.coalesce("least", place))
    answers = placed.select("chunk", F.struct(
        "row", "n", F.col("least.doc_id").alias("component"),
        ((F.col("least.chunk") == F.col("chunk")) & (F.col("least.row") == F.col("row"))).alias("first")).alias("part"))

    def tell(chunk, batch, parts):
        parts.sort(key=lambda p: p["row"])
        yield extend(batch, n_shingles=pa.array([p["n"] for p in parts], pa.int64()),
                     component_id=pa.array([p["component"] for p in parts], pa.int64()),
                     first_of_group=pa.array([p["first"] for p in parts], pa.bool_()))

    return each_chunk(with_answers(chunks, answers), tell, extended(
        docs, StructField("n_shingles", LongType()), StructField("component_id", LongType()),
        StructField("first_of_group", BooleanType())))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the size of its shingle set and its group of near duplicates."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicate_groups(spark, docs).select("doc_id", "n_shingles", "component_id")
