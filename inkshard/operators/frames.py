"""Operators over any table of samples identified by a dense ``sample_id``.

These are the building blocks the jobs use, in a form that takes and returns
plain DataFrames: positional slices, whole-copy replication, contiguous shards,
pairing by position, feature preparation, averaging, prediction, evaluation and
writing IDX files. Rows are identified by position, so operators that need
dense ids check them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkshard.functions.columns import flatten_matrix, one_hot as one_hot_column, reshape
from inkshard.operators import scoring
from inkshard.operators.datasets import scaled_features
from inkshard.sources import idx_writer


def slice_samples(df: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Rows with start <= sample_id < end; the filter reaches Parquet scans."""
    if start < 0 or (end is not None and start > end):
        raise ValueError(f"invalid range [{start}, {end})")
    out = df.where(F.col("sample_id") >= start)
    return out if end is None else out.where(F.col("sample_id") < end)


def count_samples(df: DataFrame) -> DataFrame:
    """One row with the number of samples."""
    return df.agg(F.count("*").alias("n"))


def _dense_count(df: DataFrame) -> int:
    row = df.agg(F.count("*").alias("n"), F.min("sample_id").alias("lo"), F.max("sample_id").alias("hi"),
                 F.count_distinct("sample_id").alias("d")).first()
    n = int(row["n"])
    if n and (row["lo"] != 0 or row["hi"] != n - 1 or row["d"] != n):
        raise ValueError("sample_id must be dense from 0")
    return n


def replicate(df: DataFrame, copies: int, n: int | None = None) -> DataFrame:
    """``copies`` whole copies in order: output row j is input row j mod N,
    with ``sample_id`` = copy * N + input id and ``copy`` recorded. Copies come from a
    generator on each row, so the work spreads with the input partitions. ``n`` is the
    number of rows if they are known to be dense; otherwise that is checked."""
    if copies < 0:
        raise ValueError("copies must not be negative")
    n = _dense_count(df) if n is None else n
    if copies == 0:
        return df.where(F.lit(False)).withColumn("copy", F.lit(0))
    out = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return out.withColumn("sample_id", F.col("copy").cast("long") * F.lit(n) + F.col("sample_id"))


def shard_of(sample_id, q: int, shards: int, remainder: str):
    """Shard number of a dense id, or null for a dropped remainder row."""
    base = F.floor(sample_id / F.lit(q)).cast("int")
    if remainder == "last":
        return F.least(base, F.lit(shards - 1))
    return F.when(sample_id < F.lit(q * shards), base)


def assign_shards(df: DataFrame, num_shards: int = 4, remainder: str = "drop", n: int | None = None) -> DataFrame:
    """Contiguous shards [s*q, (s+1)*q) with q = floor(N/P); the last N - q*P
    rows are dropped ('drop') or join the last shard ('last'). ``n`` as in ``replicate``."""
    if remainder not in ("drop", "last"):
        raise ValueError(f"unknown remainder rule {remainder!r}")
    n = _dense_count(df) if n is None else n
    if num_shards < 1 or num_shards > n:
        raise ValueError(f"shard count {num_shards} must lie in 1..{n}")
    q = n // num_shards
    return df.withColumn("shard", shard_of(F.col("sample_id"), q, num_shards, remainder)).where(
        F.col("shard").isNotNull())


def pair_by_position(images: DataFrame, labels: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Image i with label i: an inner join on the position keys."""
    return images.join(labels, list(keys), "inner")


def normalize_pixels(df: DataFrame) -> DataFrame:
    """Add ``features``: each pixel byte divided by 255.0, row-major."""
    return df.withColumn("features", scaled_features("pixels"))


def reshape_image(df: DataFrame) -> DataFrame:
    """Add ``image``: the features as a height x width matrix."""
    return df.withColumn("image", reshape("features", "height", "width"))


def flatten_image(df: DataFrame) -> DataFrame:
    """Replace ``features`` with the matrix ``image`` flattened row by row."""
    return df.withColumn("features", flatten_matrix("image"))


def one_hot(df: DataFrame, num_classes: int = 10) -> DataFrame:
    """Add ``target``: 1.0 at the label's index, 0.0 elsewhere. A null or
    out-of-range label raises an error when the rows are computed."""
    bad = F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= num_classes)
    checked = F.when(bad, F.raise_error(F.concat(F.lit("label out of range: "), F.coalesce(
        F.col("label").cast("string"), F.lit("null"))))).otherwise(F.col("label"))
    return df.withColumn("target", one_hot_column(checked, num_classes))


def average_params(shard_models: DataFrame, groups=()) -> DataFrame:
    """Plain element-wise mean of ``params`` (per group), as a partial + final
    vector-mean aggregate."""
    return shard_models.groupBy(*groups).agg(
        Summarizer.mean(array_to_vector("params")).alias("m")
    ).select(*groups, vector_to_array("m").alias("params"))


def _model(model) -> dict:
    if isinstance(model, dict):
        return {"layers": list(model["layers"]), "params": np.asarray(model["params"], dtype=np.float64)}
    row = model.first()
    return {"layers": list(row["layers"]), "params": np.asarray(row["params"], dtype=np.float64)}


def predict(df: DataFrame, model) -> DataFrame:
    """Add ``probability`` and ``prediction`` (first largest probability).
    ``model`` is a one-row model table (layers, params) or a dict."""
    return scoring.predict(df, _model(model), [c for c in df.columns if c not in ("features",)])


def evaluate(df: DataFrame, model) -> DataFrame:
    """n, mean clipped cross-entropy and accuracy of a model on labelled rows."""
    scored = predict(df, model)
    return scored.agg(
        F.count("*").alias("n"), F.avg("loss").alias("loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def write_idx(df: DataFrame, path: str, kind: str = "images", single_file: bool = False,
              records_per_part: int = idx_writer.RECORDS_PER_PART) -> DataFrame:
    """Write rows with a dense ``sample_id`` as IDX: complete part files named
    by their first id under ``path`` (published when all are written), or
    with ``single_file`` one file at ``path``. Images need height, width and
    pixels; labels need label. Returns the written files' rows."""
    spark = df.sparkSession
    n = _dense_count(df)
    if kind == "labels":
        recs = df.select(F.lit("x").alias("group"), "sample_id", F.lit(1).alias("height"), F.lit(1).alias("width"),
                         F.lit(bytearray(b"\x00")).alias("pixels"), F.col("label").cast("int").alias("label"))
        h = w = 0
    else:
        recs = df.select(F.lit("x").alias("group"), "sample_id", "height", "width", "pixels")
        first = df.select("height", "width").first()
        h, w = (int(first["height"]), int(first["width"])) if first else (0, 0)
    folder = path.rstrip("/").rsplit("/", 1)[0]
    parts, staging = idx_writer.write_parts(recs, folder, complete=not single_file, per_part=records_per_part)
    parts = parts.where(F.col("kind") == kind)
    if not single_file:
        rows = parts.select("first_id", "n", "length", "content_md5").collect()
        idx_writer.publish(f"{staging}/x/{kind}", path)
        idx_writer.remove_staging(staging)
        return spark.createDataFrame([tuple(r) for r in rows], "first_id long, n long, length long, content_md5 string")
    sources = [r["file"] for r in parts.orderBy("first_id").select("file").collect()]
    done = idx_writer.concat_files(spark, [(path, idx_writer.header(kind, n, h, w), sources)]).collect()
    idx_writer.remove_staging(staging)
    return spark.createDataFrame([(0, n, done[0]["length"], done[0]["content_md5"])],
                                 "first_id long, n long, length long, content_md5 string")


__all__ = [
    "slice_samples", "count_samples", "replicate", "assign_shards", "pair_by_position", "normalize_pixels",
    "reshape_image", "flatten_image", "one_hot", "average_params", "predict", "evaluate", "write_idx",
]
