"""A Merkle manifest of a dataset: one digest that vouches for every document.

Each language has a tree over its documents in the order of their ids, and a last tree
joins the languages. A document's place in that order comes from bitmaps: every block of
ids has a bitmap of those present, a directory adds up the bits of all blocks before it,
and the bits below an id give the rest. So no document is sorted or moved to find its
place. Nodes with places then fall into slot arrays of fixed length by key; each array
reduces many levels at once, and its siblings travel back down as proofs.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace

BLOCK_BITS = 15
FANOUT_BITS = 16
SLOT_BITS = 10
LEFT, RIGHT = "<", ">"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values, each as its length in bytes, a colon and its text, or ``-`` if
    null, so that no two rows of values read alike."""
    part = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*(part(v.cast("string")) for v in values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode("ascii")).hexdigest()


def fold(node: str, siblings: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for sibling in siblings:
        node = digest(sibling[1:] + node if sibling[:1] == LEFT else node + sibling[1:])
    return node


def reduced(slots: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level above and with ``slots``. A node without a partner is
    hashed alone."""
    out = [slots]
    for _ in range(levels):
        out.append([digest("".join(out[-1][i:i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def siblings_of(tree: list[list[str]], at: int) -> list[str]:
    """The sibling of slot ``at`` and of each node above it, marked with its side; empty
    if there is none."""
    out = []
    for level in tree[:-1]:
        partner = at ^ 1
        out.append((LEFT if at & 1 else RIGHT) + level[partner] if partner < len(level) else "")
        at >>= 1
    return out


def first_places(blocks: DataFrame) -> DataFrame:
    """The directory: how many bits of a group stand before each block (grp, block, n).
    Blocks add up within the next 16 bits of their number, these within the next, and so
    on, so that no window holds more than 65,536 rows."""
    directory, level = blocks.select("grp", "block", F.lit(0).cast("long").alias("start")), blocks.select("grp", F.col("block").alias("part"), "n")
    for shift in range(0, 64 - BLOCK_BITS, FANOUT_BITS):
        inside = Window.partitionBy("grp", F.shiftright("part", FANOUT_BITS)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        before = level.select("grp", "part", F.coalesce(F.sum("n").over(inside), F.lit(0)).alias("before"))
        directory = directory.withColumn("part", F.shiftright("block", shift)).join(before, ["grp", "part"]).select(
            "grp", "block", (F.col("start") + F.col("before")).alias("start"))
        level = level.groupBy("grp", F.shiftright("part", FANOUT_BITS).alias("part")).agg(F.sum("n").alias("n"))
    return directory


def placed(work: Workspace, rows: DataFrame) -> DataFrame:
    """``rows`` (grp, id and others) with place, the rank of the id in its group from 0.
    A bitmap holds an id once: if ids repeat or are missing, rows are first numbered in
    the order of ids and leaves, null ids first."""
    block = F.shiftright("id", BLOCK_BITS) + (1 << 63 - BLOCK_BITS)  # not negative
    bit = F.col("id").bitwiseAND((1 << BLOCK_BITS) - 1)

    def bitmaps(name: str, rows: DataFrame) -> DataFrame:
        found = rows.where("id is not null").groupBy("grp", block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
        return work.store(name, found.withColumn("n", F.bitmap_count("bits")))

    blocks = bitmaps("bitmaps", rows)
    if (blocks.agg(F.sum("n")).first()[0] or 0) < rows.count():
        ordered = rows.repartitionByRange("id", "leaf").sortWithinPartitions("id", "leaf")
        rows = work.store("numbered", ordered.withColumn("id", F.monotonically_increasing_id()))
        blocks = bitmaps("numbered_bitmaps", rows)
    index = work.store("index", blocks.join(first_places(blocks), ["grp", "block"]).select("grp", "block", "start", "bits"))
    octet = F.shiftright(bit, 3).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), octet + 1, F.lit(1))), 16, 10).cast("int")
    lower = F.bit_count(byte.bitwiseAND(F.expr("shiftleft(1, cast(id & 7 as int)) - 1")))
    place = F.col("start") + F.bitmap_count(F.substring(F.col("bits"), F.lit(1), octet)) + lower
    return rows.withColumn("block", block).join(index, ["grp", "block"]).withColumn("place", place).drop("block", "start", "bits")


def grow(work: Workspace, name: str, nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The trees over ``nodes`` (grp, place, node and others), one a group: the nodes at
    every ``SLOT_BITS``-th level, and the roots (grp, node). A slot array holds the nodes
    that meet within as many levels, and one task reduces it."""
    # A tree over n nodes has as many levels as n - 1 has binary digits.
    levels = F.when(F.count(F.lit(1)) > 1, F.length(F.bin(F.count(F.lit(1)) - 1))).otherwise(0)
    heights = work.store(f"{name}_heights", nodes.groupBy("grp").agg(levels.cast("int").alias("levels")))
    most = heights.agg(F.max("levels")).first()[0] or 0
    passes = [nodes.join(heights, "grp").withColumn("slot", F.shiftright("place", SLOT_BITS))]

    def reduce_slots(key, table):
        table, levels = table.sort_by("place"), table.column("levels")[0].as_py()
        top = reduced(table.column("node").to_pylist(), min(levels, SLOT_BITS))[-1]
        return pa.table({"grp": [key[0].as_py()], "place": [key[1].as_py()], "node": top, "levels": pa.array([max(0, levels - SLOT_BITS)], pa.int32())})

    for number in range(-(-most // SLOT_BITS)):
        up = passes[-1].groupBy("grp", "slot").applyInArrow(reduce_slots, "grp string, place long, node string, levels int")
        passes.append(work.store(f"{name}{number}", up.withColumn("slot", F.shiftright("place", SLOT_BITS))))
    return passes[:-1] if most else passes, work.store(f"{name}_roots", passes[-1].select("grp", "node"))


def prove(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first of ``passes`` with siblings: those of each node up to its root, and what
    ``above`` (grp, siblings) holds on the way from there."""
    def descend(names):
        def run(key, table, path):
            levels = table.column("levels")[0].as_py() if table.num_rows else 0
            table, found = table.sort_by("place"), []
            if table.num_rows:
                tree, rest = reduced(table.column("node").to_pylist(), min(levels, SLOT_BITS)), path.column("siblings")[0].as_py()
                found = [siblings_of(tree, at) + rest for at in range(table.num_rows)]
            return pa.table({n: table.column(n) for n in names} | {"siblings": pa.array(found, pa.list_(pa.string()))})
        return run

    found = above.select("grp", F.lit(0).cast("long").alias("place"), "siblings")
    for nodes in reversed(passes):
        kept = {f.name: f.dataType.simpleString() for f in nodes.schema if f.name not in ("slot", "levels")}
        paths = found.select("grp", F.col("place").alias("slot"), "siblings")
        found = nodes.groupBy("grp", "slot").cogroup(paths.groupBy("grp", "slot")).applyInArrow(
            descend(list(kept)), ", ".join(f"`{n}` {t}" for n, t in kept.items()) + ", siblings array<string>")
    return found


def manifest(spark: SparkSession, docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
             key: str = "doc_id", group: str = "lang", received: Column | None = None) -> DataFrame:
    """One row for every row of ``docs``: its key, leaf, siblings, subroot, root and received.

    A leaf is the digest of the ``columns``; other columns take no part. The leaves of
    each value of ``group`` form a tree in the order of the integer ``key``; each two
    nodes on end become the digest of both, a last one without a partner of itself, until
    one is left, the subroot. Subroots in the order of their groups, null first, form the
    tree of the root. siblings lists what ``fold`` needs to lead a leaf to the root.

    ``received`` is the leaf of a copy to check, by default the own one. Null and repeated
    keys are allowed: null ones come first, rows that share one follow their leaves. An
    empty table has no rows.
    """
    work = Workspace(spark)
    leaf = leaf_digest(*(F.col(c) for c in columns))
    name = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = work.store("leaves", docs.select(name.alias("grp"), F.col(key).cast("long").alias("id"), F.col(key).cast("long").alias(key),
                                              leaf.alias("leaf"), (leaf if received is None else received).alias("received")))
    nodes = work.store("places", placed(work, leaves).drop("id").withColumnRenamed("leaf", "node"))
    passes, subroots = grow(work, "tree", nodes)
    order = Window.partitionBy("grp").orderBy("name")
    tops = subroots.select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node").withColumn("place", (F.row_number().over(order) - 1).cast("long"))
    top_passes, root = grow(work, "top", work.store("subroots", tops))
    above = prove(top_passes, root.select("grp", F.array().cast("array<string>").alias("siblings")))
    above = work.store("above", above.select(F.col("name").alias("grp"), F.col("node").alias("subroot"), "siblings").crossJoin(
        root.select(F.col("node").alias("root"))))
    return prove(passes, above).join(above.drop("siblings"), "grp").select(
        key, F.col("node").alias("leaf"), "siblings", "subroot", "root", "received")


def checked(proofs: DataFrame) -> DataFrame:
    """``manifest`` rows with folded_root, to which received and the siblings lead, and
    proof_sha256, the digest of the siblings."""

    def run(batches):
        for batch in batches:
            siblings = batch.column("siblings").to_pylist()
            found = [fold(node, path) for node, path in zip(batch.column("received").to_pylist(), siblings)]
            proof = [digest("".join(s[1:] for s in path)) for path in siblings]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(proof, pa.string())],
                                             names=[*batch.schema.names, "folded_root", "proof_sha256"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in proofs.schema)
    return proofs.mapInArrow(run, f"{schema}, folded_root string, proof_sha256 string")
