"""Approximate nearest neighbours by cosine, through a neighbour graph.

NN-descent: every vector starts with the best of a few random groups. Then vectors that
share a neighbour are compared, as neighbours of neighbours tend to be neighbours, and
each keeps the nearest it has met, until hardly any edge changes. A query walks this
graph from its own place: it opens the neighbours of the best vectors found so far until
all of these are open. Neither the rounds nor the steps are fixed, so a larger table gets
more of them. Equal vectors are one node of the graph. Graph and walk use half precision;
results are scored again on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace
from inkshard.llm.nearest_neighbours import usable
from inkshard.session import read_table

NEIGHBOURS = 32
GROUP = 64
GROUPINGS = 4
OFFERS = 6
FEW_CHANGES = 0.01
WIDTH = 256
EDGE = "node long, other long, score float"


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows with a length of 1. Scaling them first keeps squares of very large or small
    components in range."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def matrix(column: pa.Array, dtype) -> np.ndarray:
    """Unit vectors from rows that hold vectors as bytes of ``dtype``."""
    return unit(np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1).astype(np.float64))


def nearest(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best others of each node. An edge is fresh if no old one is the same."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    once = edges.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh"))
    return once.withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep).drop("place")


def compare_groups(members: DataFrame) -> DataFrame:
    """Edges between the members (centre, node, short, worst) of each group: the best
    few of every member, if they beat the worst neighbour it has."""

    def compare(rows: pa.Table):
        nodes, worst = rows.column("node").to_numpy(), rows.column("worst").to_numpy()
        vectors = matrix(rows.column("short").combine_chunks(), np.float16).astype(np.float32)
        scores = vectors @ vectors.T
        scores[nodes[:, None] == nodes] = -2
        few = min(OFFERS, len(nodes))
        best = np.argpartition(-scores, few - 1, axis=1)[:, :few]
        value = np.take_along_axis(scores, best, 1)
        row, at = np.nonzero((value > worst[:, None]) & (value > -2))
        return nodes[row], nodes[best[row, at]], value[row, at]

    def edges_of(found):
        node, other, score = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(other), pa.array(score, pa.float32())],
                                          names=["node", "other", "score"])

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            centre = table.column("centre").to_numpy()
            cuts = np.r_[0, np.flatnonzero(centre[1:] != centre[:-1]) + 1]
            found = [compare(table.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])]
            held = table.slice(cuts[-1])
            if found:
                yield edges_of(found)
        if held is not None and held.num_rows:
            yield edges_of([compare(held)])

    groups = members.select("centre", "node", "short", "worst").repartition("centre").sortWithinPartitions("centre")
    return groups.mapInArrow(run, EDGE).withColumn("fresh", F.lit(True))


def neighbour_graph(work: Workspace, nodes: DataFrame, count: int) -> DataFrame:
    """The approximate nearest neighbours (node, other, score) of all ``count`` nodes
    (node, short)."""
    groups = count // GROUP + 1
    # Groups of several groupings overlap at random, which ties the whole graph together.
    centres = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(groups)) + i * groups for i in range(GROUPINGS)]
    start = nodes.select(F.explode(F.array(*centres)).alias("centre"), "node", "short", F.lit(-2.0).cast("float").alias("worst"))
    edges, step = work.store("edges0", nearest(compare_groups(start), NEIGHBOURS)), 0
    sample = Window.partitionBy("centre").orderBy(F.desc("fresh"), F.xxhash64("centre", "node"))
    while edges.where("fresh").count() > FEW_CHANGES * NEIGHBOURS * count:
        step += 1
        back = edges.select(F.col("other").alias("centre"), "node", "fresh").withColumn("place", F.row_number().over(sample))
        pairs = edges.select(F.col("node").alias("centre"), F.col("other").alias("node"), "fresh").unionByName(
            back.where(F.col("place") <= NEIGHBOURS).drop("place")).groupBy("centre", "node").agg(F.max("fresh").alias("fresh"))
        # Where no member is new, all have been compared before.
        pairs = pairs.withColumn("fresh", F.max("fresh").over(Window.partitionBy("centre"))).where("fresh")
        worst = edges.groupBy("node").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))
        known = nodes.join(worst, "node", "left").select(
            "node", "short", F.when(F.col("n") >= NEIGHBOURS, F.col("worst")).otherwise(F.lit(-2.0)).cast("float").alias("worst"))
        offers = compare_groups(pairs.join(known, "node"))
        edges = work.store(f"edges{step}", nearest(edges.withColumn("fresh", F.lit(False)).unionByName(offers), NEIGHBOURS))
        work.drop(f"edges{step - 1}")
    return edges.drop("fresh")


def score_pairs(pairs: DataFrame, left: str, right: str, dtype, kind: str) -> DataFrame:
    """``pairs`` (node, other) with the cosine of two columns of packed vectors."""

    def run(batches):
        for b in batches:
            if b.num_rows:
                score = (matrix(b.column(left), dtype) * matrix(b.column(right), dtype)).sum(1)
                yield pa.RecordBatch.from_arrays([b.column("node"), b.column("other"), pa.array(
                    score, pa.float32() if kind == "float" else pa.float64())], names=["node", "other", "score"])

    return pairs.select("node", "other", left, right).mapInArrow(run, f"node long, other long, score {kind}")


def walk(work: Workspace, nodes: DataFrame, edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The best nodes (node, other, score) that a greedy search from each start finds."""
    found, step = work.store("found0", edges.join(starts, "node", "left_semi").withColumn("opened", F.lit(False))), 0
    steps = edges.select(F.col("node").alias("other"), F.col("other").alias("next"))
    ends = nodes.select(F.col("node").alias("other"), F.col("short").alias("end"))
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    while not found.where("not opened").isEmpty():
        step += 1
        met = found.where("not opened").join(steps, "other").select("node", F.col("next").alias("other"), F.lit(False).alias("known"))
        # One aggregate drops both repeats and what is among the best already.
        fresh = met.where("node <> other").unionByName(found.select("node", "other", F.lit(True).alias("known"))).groupBy(
            "node", "other").agg(F.max("known").alias("known")).where("not known").drop("known")
        scored = score_pairs(fresh.join(ends, "other").join(nodes, "node"), "short", "end", np.float16, "float")
        every = found.withColumn("opened", F.lit(True)).unionByName(scored.withColumn("opened", F.lit(False)))
        found = work.store(f"found{step}", every.withColumn("place", F.row_number().over(best)).where(
            F.col("place") <= WIDTH).drop("place"))
        work.drop(f"found{step - 1}")
    return found.drop("opened")


def search(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest others by cosine of each row of ``vectors`` (vec_id, embedding)
    for which ``queries`` holds: query_id, rank, vec_id and score. A few neighbours may be
    missed; every score is exact. Other columns are ignored.

    Ties go to the smaller vec_id. Vectors that are null, zero or not finite take no part,
    nor do rows without an id; all others must have one length. Rows that share a vec_id
    count as one candidate with the best of their scores, and never for their own id.
    """
    work = Workspace(spark)

    def shorten(batches):
        for b in batches:
            if b.num_rows:
                rows = np.array(b.column("embedding").to_pylist(), np.float64)
                yield pa.RecordBatch.from_arrays([
                    b.column("vec_id"), b.column("query"), pa.array([v.tobytes() for v in rows], pa.binary()),
                    pa.array([v.tobytes() for v in unit(rows).astype(np.float16)], pa.binary())],
                    names=["vec_id", "query", "vector", "short"])

    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), "embedding", F.coalesce(queries, F.lit(False)).alias("query"))
    lengths = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding"))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have between {lengths[0]} and {lengths[1]} components")
    rows = rows.mapInArrow(shorten, "vec_id long, query boolean, vector binary, short binary")
    rows = work.store("rows", rows.withColumn("node", F.xxhash64("vector")))
    nodes = work.store("nodes", rows.groupBy("node").agg(F.first("short").alias("short"), F.first("vector").alias("vector")))
    short = nodes.select("node", "short")
    asked = rows.where("query").select("node", F.col("vec_id").alias("query_id")).distinct()
    starts = asked.select("node").distinct()
    found = walk(work, short, neighbour_graph(work, short, nodes.count()), starts)

    # More than k nodes, as half precision may have swapped neighbours in rank.
    near = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    found = found.withColumn("place", F.row_number().over(near)).where(F.col("place") <= 4 * k).select("node", "other")
    found = found.unionByName(starts.select("node", F.col("node").alias("other")))
    ends = nodes.select(F.col("node").alias("other"), F.col("vector").alias("end"))
    exact = score_pairs(found.join(ends, "other").join(nodes, "node"), "vector", "end", np.float64, "double")
    # Of equal vectors k + 1 ids suffice, and so do k + 1 ids for all queries of a node:
    # each leaves out one at most, its own.
    first = Window.partitionBy("other").orderBy("vec_id")
    members = rows.select(F.col("node").alias("other"), "vec_id").distinct().withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= k + 1).drop("place")
    best = Window.partitionBy("node").orderBy(F.desc("score"), "vec_id")
    listed = exact.join(members, "other").groupBy("node", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = listed.join(asked, "node").where("vec_id <> query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return answers.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return search(spark, read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
