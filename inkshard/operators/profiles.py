"""Data-quality profiles of captures: pixel statistics, class means, arrival
latency, lost positions and approximate summaries with bounded memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions.arrays import binary_matrix
from inkshard.operators import captures
from inkshard.operators.ranking import dense_index, nearest_rank_quantiles

# Distinct counts use 2 to this power of registers, a byte each.
SKETCH_SIZE = 15

PIXEL_MOMENTS = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("squares", T.LongType()),
    T.StructField("zeros", T.LongType()),
])


@F.arrow_udf(PIXEL_MOMENTS)
def pixel_moments(pixels: pa.Array) -> pa.Array:
    """Exact integer moments of each image's bytes: count, sum, sum of squares
    and number of zero bytes. Rows of equal length are handled as one matrix
    per batch, so the work is vectorised over images."""
    import pyarrow.compute as pc

    rows = len(pixels)
    n = np.zeros(rows, dtype=np.int64)
    total = np.zeros(rows, dtype=np.int64)
    squares = np.zeros(rows, dtype=np.int64)
    zeros = np.zeros(rows, dtype=np.int64)
    valid = ~pixels.is_null().to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.binary_length(pixels), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[valid]):
        idx = np.flatnonzero(valid & (lengths == size))
        m = binary_matrix(pixels.take(pa.array(idx)), int(size)).astype(np.int64)
        n[idx] = size
        total[idx] = m.sum(axis=1)
        squares[idx] = (m * m).sum(axis=1)
        zeros[idx] = (m == 0).sum(axis=1)
    mask = pa.array(~valid)
    return pa.StructArray.from_arrays(
        [pa.array(n, mask=~valid), pa.array(total, mask=~valid), pa.array(squares, mask=~valid),
         pa.array(zeros, mask=~valid)],
        names=["n", "total", "squares", "zeros"], mask=mask,
    )


def image_ink(df: DataFrame) -> DataFrame:
    """Add per-image moments and ``ink`` = mean of byte/255."""
    m = df.withColumn("_m", pixel_moments("pixels"))
    return m.withColumn("ink", F.col("_m.total") / (F.lit(255.0) * F.col("_m.n")))


def pixel_statistics(images: DataFrame) -> DataFrame:
    """Per dataset and split: pixel mean and population standard deviation over
    all clean pixels (as byte/255), share of zero bytes, blank images and mean
    per-image ink. Sums are exact integers, so the result does not depend on
    partitioning."""
    m = image_ink(captures.clean_captures(images))
    agg = m.groupBy("dataset", "split").agg(
        F.count("*").alias("images"),
        F.sum("_m.n").alias("_n"),
        F.sum("_m.total").alias("_s"),
        F.sum("_m.squares").alias("_q"),
        F.sum("_m.zeros").alias("_z"),
        F.sum((F.col("_m.zeros") == F.col("_m.n")).cast("long")).alias("blank_images"),
        F.avg("ink").alias("mean_ink"),
    )
    mean = F.col("_s") / (F.lit(255.0) * F.col("_n"))
    var = (F.col("_q") / F.col("_n") - (F.col("_s") / F.col("_n")) ** 2) / F.lit(255.0 * 255.0)
    return agg.select(
        "dataset", "split", "images",
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev"),
        (F.col("_z") / F.col("_n")).alias("zero_share"),
        "blank_images",
        "mean_ink",
    )


def mean_image_per_class(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Element-wise mean image per dataset and label over training samples,
    computed as a vector mean aggregate (partial sums on every executor)."""
    samples = captures.prepared(images, labels).where(F.col("split") == "train")
    sizes = samples.groupBy("dataset").agg(
        F.min(F.col("height") * F.col("width")).alias("lo"), F.max(F.col("height") * F.col("width")).alias("hi")
    )
    mixed = sizes.where(F.col("lo") != F.col("hi")).select("dataset").collect()
    if mixed:
        raise ValueError(f"dataset {mixed[0]['dataset']} mixes image sizes")
    from inkshard.operators.datasets import scaled_features

    vec = samples.select("dataset", "label", array_to_vector(scaled_features("pixels")).alias("v"))
    return vec.groupBy("dataset", "label").agg(
        F.count("*").alias("n"), Summarizer.mean(F.col("v")).alias("m")
    ).select("dataset", "label", "n", vector_to_array("m").alias("mean_features"))


def capture_latency(images: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles (50, 95, 99) of ingestion delay per
    dataset, the largest delay and the share arriving a day or more late."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("captured_at")) / F.lit(1e6)
    d = images.select("dataset", delay.alias("delay"))
    basic = d.groupBy("dataset").agg(
        F.count("*").alias("arrivals"),
        F.max("delay").alias("max_delay"),
        F.avg((F.col("delay") >= 86400).cast("double")).alias("late_share"),
    )
    q = nearest_rank_quantiles(d, "dataset", "delay", [0.5, 0.95, 0.99])
    wide = q.groupBy("dataset").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias("p95"),
        F.max(F.when(F.col("p") == 0.99, F.col("value"))).alias("p99"),
    )
    return basic.join(wide, "dataset", "left").select(
        "dataset", "arrivals", "p50", "p95", "p99", "max_delay", "late_share"
    )


def position_gaps(images: DataFrame) -> DataFrame:
    """Maximal runs of missing positions strictly inside each dataset split.

    A run starts after a present position whose successor is absent and ends
    before a present position whose predecessor is absent; both come from
    anti-joins, and the i-th start pairs with the i-th end through exact dense
    ranks, so no task holds a whole split."""
    present = captures.with_split(images).select("dataset", "split", "position").distinct()
    bounds = present.groupBy("dataset", "split").agg(F.min("position").alias("lo"), F.max("position").alias("hi"))
    nxt = present.select("dataset", "split", (F.col("position") + 1).alias("position"))
    prv = present.select("dataset", "split", (F.col("position") - 1).alias("position"))
    starts = (
        nxt.join(present, ["dataset", "split", "position"], "left_anti")
        .join(bounds, ["dataset", "split"]).where(F.col("position") < F.col("hi"))
        .select("dataset", "split", "position")
    )
    ends = (
        prv.join(present, ["dataset", "split", "position"], "left_anti")
        .join(bounds, ["dataset", "split"]).where(F.col("position") > F.col("lo"))
        .select("dataset", "split", "position")
    )
    s = dense_index(starts, ["dataset", "split"], "position", "k").withColumnRenamed("position", "first_missing")
    e = dense_index(ends, ["dataset", "split"], "position", "k").withColumnRenamed("position", "last_missing")
    return s.join(e, ["dataset", "split", "k"]).select(
        "dataset", "split", "first_missing", "last_missing",
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing"),
    )


def approx_distinct_images(images: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct image contents per dataset from a HyperLogLog sketch
    (fixed memory per dataset; about 1% error at lg_k 14), with the exact clean
    count. Identical contents hash alike, so copies never inflate it."""
    caps = captures.clean_captures(images)
    content = F.concat_ws(":", F.col("height").cast("string"), F.col("width").cast("string"), F.sha2("pixels", 256))
    return caps.groupBy("dataset").agg(
        F.count("*").alias("clean"),
        F.hll_sketch_estimate(F.hll_sketch_agg(content, lg_k)).alias("distinct_images"),
    ).select("dataset", "clean", "distinct_images")


def approx_ink_quantiles(images: DataFrame) -> DataFrame:
    """Approximate deciles of per-image ink per dataset from a KLL sketch
    (bounded memory; rank error well under 1%), with the exact count."""
    inks = image_ink(captures.clean_captures(images))
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = inks.groupBy("dataset").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("ink", 400).alias("sk")
    )
    return agg.select(
        "dataset", "n",
        F.explode(F.arrays_zip(
            F.array(*[F.lit(q) for q in qs]).alias("q"),
            F.kll_sketch_get_quantile_double("sk", F.array(*[F.lit(q) for q in qs])).alias("value"),
        )).alias("z"),
    ).select("dataset", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n")


SUMMARY = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("writer_id", T.LongType()),
    T.StructField("count", T.LongType()),
])


def _trim(counts: dict, k: int) -> dict:
    """Misra-Gries reduction: keep at most k counters by subtracting the
    (k+1)-th largest count from all and dropping those that reach zero."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {w: c - cut for w, c in counts.items() if c > cut}


def _summaries(k: int):
    def run(batches):
        per: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ds = np.asarray(batch.column("dataset").to_pylist(), dtype=object)
            ws = batch.column("writer_id").to_numpy()
            for d in np.unique(ds):
                values, counts = np.unique(ws[ds == d], return_counts=True)
                cur = per.setdefault(d, {})
                for w, c in zip(values.tolist(), counts.tolist()):
                    cur[w] = cur.get(w, 0) + c
                per[d] = _trim(cur, k)
        rows = [(d, w, c) for d, cur in per.items() for w, c in cur.items()]
        if rows:
            yield pa.RecordBatch.from_pydict({
                "dataset": pa.array([r[0] for r in rows], pa.string()),
                "writer_id": pa.array([r[1] for r in rows], pa.int64()),
                "count": pa.array([r[2] for r in rows], pa.int64()),
            })

    return run


def approx_writer_heavy_hitters(images: DataFrame, min_share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Writers holding at least ``min_share`` of a dataset's clean captures,
    from mergeable Misra-Gries summaries.

    Every task keeps at most k = ceil(1/error) + 1 counters per dataset,
    whatever the data size; summaries are merged by summing counters per writer
    and trimming back to k per dataset. Each estimate undercounts by at most
    error * n, so a writer is reported when its estimate reaches
    (min_share - error) * n: every writer at ``min_share`` or more is found,
    and none under min_share - 2 * error can be. The merged summary table has
    at most k rows per dataset and partition."""
    k = int(np.ceil(1.0 / error)) + 1
    caps = captures.clean_captures(images)
    totals = caps.groupBy("dataset").agg(F.count("*").alias("n_total"))
    known = caps.where(F.col("writer_id").isNotNull()).select("dataset", "writer_id")
    partial = known.mapInArrow(_summaries(k), SUMMARY)
    summed = partial.groupBy("dataset", "writer_id").agg(F.sum("count").alias("c"))
    # Merge: keep the k largest counters per dataset, less the (k+1)-th.
    ranked = summed.withColumn(
        "_r", F.row_number().over(Window.partitionBy("dataset").orderBy(F.col("c").desc(), "writer_id")))
    cut = ranked.where(F.col("_r") == k + 1).select("dataset", F.col("c").alias("_cut"))
    merged = ranked.where(F.col("_r") <= k).join(cut, "dataset", "left").select(
        "dataset", "writer_id", (F.col("c") - F.coalesce("_cut", F.lit(0))).alias("estimated_n"))
    return merged.join(totals, "dataset").where(
        F.col("estimated_n") >= F.lit(min_share - error) * F.col("n_total")
    ).select("dataset", "writer_id", "estimated_n", "n_total")


def capture_volume(images: DataFrame) -> DataFrame:
    """Clean captures with their distinct writers and images: in all (level 0), by dataset
    (1), by split (2) and by UTC month of capture (3).

    One aggregate over the captures gives each month's sketches, and merging those gives
    the levels above, so a writer found in many months counts once there. Counts of
    captures are exact, the distinct ones estimates with a standard error of 0.6%."""
    usable = captures.with_split(images).where(captures.well_formed())
    clean = captures.latest_per_key(usable.withColumn("content", F.xxhash64("height", "width", "pixels")),
                                    ["writer_id", "captured_at", "content"])
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / 86_400_000_000).cast("int"))
    months = clean.groupBy("dataset", "split", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("captures"), F.hll_sketch_agg("writer_id", F.lit(SKETCH_SIZE)).alias("writers"),
        F.hll_sketch_agg("content", F.lit(SKETCH_SIZE)).alias("images"))
    distinct = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c)
    levels = months.rollup("dataset", "split", "month").agg(
        (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"), F.sum("captures").alias("captures"),
        distinct("writers"), distinct("images"))
    return levels.where("captures > 0").select("level", "dataset", "split", "month", "captures", "writers", "images")
