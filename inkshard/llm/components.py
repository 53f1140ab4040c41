"""Connected components of very large sets of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace


def connected_components(work: Workspace, name: str, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach (node, root).

    ``links`` has the long columns a and b. Two steps alternate until nothing
    changes: every node hands its larger neighbours, and then its smaller ones, to
    the smallest node it sees. Each round is stored, so the plan stays short.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        """Edges (node, other) with the least node that ``node`` sees."""
        least = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        return edges.join(least, "node")

    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node <> other")
    edges, before, step = work.store(f"{name}0", edges.distinct()), None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        seen = smallest(larger.distinct())
        handed = seen.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            seen.select("node", F.col("least").alias("other"))).where("node <> other")
        step += 1
        edges = work.store(f"{name}{step}", handed.distinct())
        work.drop(f"{name}{step - 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.select("node", F.col("other").alias("root")).unionByName(roots)
