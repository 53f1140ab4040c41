"""Exact nearest neighbours by cosine.

Every query is compared with every vector, so no neighbour is missed at any size and
the work grows with queries times vectors. Vectors travel in packed blocks: a block
of queries meets a block of vectors in one matrix product. The product has single
precision and only rules out what cannot be among the best, with room for its
rounding; what is left is scored again in double precision.

``neighbour_graph`` searches large tables with less work, and may miss a few neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace

QUERIES = 1024
VECTORS = 2048
FOLDS = 8
PAIRS_AT_ONCE = 1 << 16


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def places(groups: np.ndarray) -> np.ndarray:
    """The place of each entry within its run of equal, sorted ``groups``, from 0."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def best_of(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best ids of each row, each id once with its best score. Ties go to
    the smaller id."""
    order = np.lexsort((-score, ids, row))
    row, ids, score = row[order], ids[order], score[order]
    first = np.r_[True, (row[1:] != row[:-1]) | (ids[1:] != ids[:-1])][:len(row)]
    row, ids, score = row[first], ids[first], score[first]
    order = np.lexsort((ids, -score, row))
    order = order[places(row[order]) < k]
    return row[order], ids[order], score[order]


def unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The embeddings of a batch with a length of 1. Scaling them first keeps squares
    of very large or small components in range."""
    rows = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed(rows: DataFrame, size: int, copies: int | None = None) -> DataFrame:
    """Rows (vec_id, embedding) as blocks (ids, vectors) of at most ``size``. With
    ``copies``, equal vectors of a block stay with that many of their smallest ids."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                ids, vectors = part.column("vec_id").to_numpy(), unit_vectors(part)
                if copies:
                    _, first, same = np.unique(vectors.view(f"V{vectors.strides[0]}").ravel(), return_index=True, return_inverse=True)
                    same, ids, _ = best_of(same, ids, np.zeros(len(ids)), copies)
                    vectors = vectors[first[same]]
                yield pa.RecordBatch.from_pydict({"ids": pa.array([ids.tobytes()], pa.binary()),
                                                  "vectors": pa.array([vectors.tobytes()], pa.binary())})

    return rows.mapInArrow(run, "ids binary, vectors binary")


def unpacked(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(ids), -1)


def nearest_in_block(asked: np.ndarray, starts: np.ndarray, ids: np.ndarray, ends: np.ndarray, k: int):
    """The ``k`` nearest ids (row, id, score) in a block of each row of ``starts``,
    without the row's own id in ``asked``."""
    rough = starts.astype(np.float32) @ ends.astype(np.float32).T
    # So many of the best rows hold k ids besides the own one, even if ids repeat.
    enough = k + 1 + len(ids) - len(np.unique(ids))
    folds = FOLDS if len(ids) >= 4 * FOLDS * enough else 1
    width = len(ids) // folds
    if width > enough:
        # The best of each fold are values of their own, so this many values reach the bound.
        best = rough[:, :folds * width].reshape(len(rough), folds, width).max(1)
        bound = np.partition(best, width - enough, axis=1)[:, width - enough]
        row, at = np.nonzero(rough >= (bound - (starts.shape[1] + 2) * 2.0 ** -22)[:, None])
    else:
        row, at = np.nonzero(np.ones(rough.shape, bool))
    other = asked[row] != ids[at]
    row, at = row[other], at[other]
    score = [(starts[row[i:i + PAIRS_AT_ONCE]] * ends[at[i:i + PAIRS_AT_ONCE]]).sum(1) for i in range(0, len(row), PAIRS_AT_ONCE)]
    return best_of(row, ids[at], np.concatenate([np.zeros(0), *score]), k)


def search(spark: SparkSession, vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest others by cosine of each row of ``vectors`` (vec_id,
    embedding) for which ``queries`` holds: query_id, rank, vec_id and score.

    Ties go to the smaller vec_id. Vectors that are null, zero or not finite take no
    part; all others must have one length. Rows that share a vec_id count as one
    candidate with the best of their scores, and never for their own id.
    """
    work = Workspace(spark)
    embedding = F.col("embedding").cast("array<double>").alias("embedding")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    asked = rows.where(F.coalesce(queries, F.lit(False))).select(F.col("vec_id").cast("long"), embedding)
    asked = asked.distinct().coalesce(asked.count() // QUERIES + 1)
    blocks = work.store("queries", packed(asked, QUERIES).withColumn("block", F.monotonically_increasing_id()))
    ends = work.store("vectors", packed(rows.select(F.col("vec_id").cast("long"), embedding), VECTORS, k + 1))

    def run(batches):
        found = {}
        for b in batches:
            for i, block in enumerate(b.column("block").to_pylist()):
                asked, starts = unpacked(b.column("asked")[i], b.column("starts")[i])
                new = nearest_in_block(asked, starts, *unpacked(b.column("ids")[i], b.column("vectors")[i]), k)
                if block in found:
                    new = best_of(*map(np.concatenate, zip(found[block][1], new)), k)
                found[block] = asked.copy(), new
        for asked, (row, ids, score) in found.values():
            yield pa.RecordBatch.from_pydict({"query_id": pa.array(asked[row]), "vec_id": pa.array(ids), "score": pa.array(score)})

    pairs = ends.crossJoin(blocks.select("block", F.col("ids").alias("asked"), F.col("vectors").alias("starts")))
    near = pairs.mapInArrow(run, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
