"""Stored network checkpoints: validation, unfolding into per-weight rows,
per-layer norms, and loading one model for scoring or training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshard.functions import mlp


class ModelError(ValueError):
    """Raised when a requested model is missing, invalid or does not fit the data."""


def expected_length(layers: Column) -> Column:
    """Sum over consecutive layer pairs of in*out + out; null for fewer than two
    entries or any non-positive entry."""
    pairs = F.arrays_zip(F.slice(layers, 1, F.size(layers) - 1).alias("a"), F.slice(layers, 2, F.size(layers)).alias("b"))
    total = F.aggregate(
        F.when(F.size(layers) >= 2, pairs),
        F.lit(0).cast("long"),
        lambda acc, p: acc + p["a"].cast("long") * p["b"] + p["b"],
    )
    bad = (F.size(layers) < 2) | F.exists(layers, lambda x: x.isNull() | (x <= 0))
    return F.when(~bad, total)


def validate_model_params(models: DataFrame) -> DataFrame:
    """One row per stored model: expected and actual parameter counts, the
    number of non-finite values and a status ('bad_layers', 'wrong_length',
    'non_finite' or 'ok')."""
    exp = expected_length(F.col("layers"))
    non_finite = F.size(F.filter("params", lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))))
    out = models.select(
        "model_id", "name",
        exp.alias("expected_length"),
        F.size("params").cast("long").alias("actual_length"),
        non_finite.cast("long").alias("non_finite"),
    )
    status = (
        F.when(F.col("expected_length").isNull(), F.lit("bad_layers"))
        .when(F.col("actual_length") != F.col("expected_length"), F.lit("wrong_length"))
        .when(F.col("non_finite") > 0, F.lit("non_finite"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def valid_models(models: DataFrame) -> DataFrame:
    """Stored models whose status is 'ok', with all their columns."""
    ok = validate_model_params(models).where(F.col("status") == "ok").select("model_id")
    return models.join(ok, "model_id", "left_semi")


def _layer_table(models: DataFrame) -> DataFrame:
    """One row per model and dense layer with fan-in, fan-out and the offset of
    its values in the flat parameter vector."""
    layers = F.col("layers")
    per_layer = F.transform(
        F.sequence(F.lit(1), F.size(layers) - 1),
        lambda l: F.struct(
            l.alias("layer"),
            F.element_at(layers, l).alias("fan_in"),
            F.element_at(layers, l + 1).alias("fan_out"),
            F.aggregate(
                F.slice(F.sequence(F.lit(1), F.size(layers) - 1), 1, l - 1),
                F.lit(0).cast("long"),
                lambda acc, k: acc + F.element_at(layers, k).cast("long") * F.element_at(layers, k + 1) + F.element_at(layers, k + 1),
            ).alias("offset"),
        ),
    )
    return models.select("model_id", "params", F.inline(per_layer))


def explode_model_params(models: DataFrame) -> DataFrame:
    """One row per weight of every valid model, addressed by (layer, i, j);
    biases have i = -1. The unfolding is a generator over each model's own
    array, so work spreads over models and layers."""
    layers = _layer_table(valid_models(models))
    values = layers.select(
        "model_id", "layer", "fan_in", "fan_out",
        F.posexplode(F.slice("params", F.col("offset") + 1, F.col("fan_in") * F.col("fan_out") + F.col("fan_out"))).alias("k", "w"),
    )
    kernel = F.col("k") < F.col("fan_in") * F.col("fan_out")
    return values.select(
        "model_id",
        F.col("layer").cast("int").alias("layer"),
        F.when(kernel, (F.col("k") / F.col("fan_out")).cast("int")).otherwise(F.lit(-1)).alias("i"),
        F.when(kernel, (F.col("k") % F.col("fan_out")).cast("int")).otherwise((F.col("k") - F.col("fan_in") * F.col("fan_out")).cast("int")).alias("j"),
        F.col("w").cast("double").alias("w"),
    )


def model_param_norms(models: DataFrame) -> DataFrame:
    """Per valid model and layer: fan-in, fan-out, kernel and bias Euclidean
    norms and the largest absolute weight, computed with array expressions."""
    layers = _layer_table(valid_models(models))
    kernel = F.slice("params", F.col("offset") + 1, F.col("fan_in") * F.col("fan_out"))
    bias = F.slice("params", F.col("offset") + F.col("fan_in") * F.col("fan_out") + 1, F.col("fan_out"))

    def sq(a):
        return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))

    return layers.select(
        "model_id",
        F.col("layer").cast("int").alias("layer"),
        F.col("fan_in").cast("int").alias("fan_in"),
        F.col("fan_out").cast("int").alias("fan_out"),
        sq(kernel).alias("kernel_norm"),
        sq(bias).alias("bias_norm"),
        F.array_max(F.transform(F.concat(kernel, bias), lambda v: F.abs(v))).alias("max_abs"),
    )


def load_model(models: DataFrame, model_id: int) -> dict:
    """One stored model as NumPy weights, after validation. Only this model's
    row (bounded by the network size) reaches the driver."""
    rows = (
        validate_model_params(models).where(F.col("model_id") == model_id)
        .join(models.select("model_id", "layers", "params", "created_at"), "model_id")
        .collect()
    )
    if not rows:
        raise ModelError(f"model {model_id} does not exist")
    row = rows[0]
    if row["status"] != "ok":
        raise ModelError(f"model {model_id} is not usable: {row['status']}")
    return {
        "model_id": int(row["model_id"]),
        "name": row["name"],
        "layers": [int(x) for x in row["layers"]],
        "params": np.asarray(row["params"], dtype=np.float64),
    }


def pick_model(models: DataFrame, first_layer: int | None = None, hidden=(50, 10)) -> int:
    """Id of the valid model, in id order, whose layers are [first_layer, *hidden]
    (any first layer when None)."""
    ok = valid_models(models).select("model_id", "layers")
    if first_layer is not None:
        want = [first_layer, *hidden]
        ok = ok.where(F.col("layers") == F.array(*[F.lit(x) for x in want]))
    row = ok.orderBy("model_id").select("model_id").first()
    if row is None:
        raise ModelError(f"no valid model with layers starting at {first_layer}")
    return int(row["model_id"])


def check_layers(model: dict, first_layer: int, hidden=(50, 10)) -> None:
    want = [first_layer, *hidden]
    if model["layers"] != want:
        raise ModelError(f"model {model['model_id']} has layers {model['layers']}, expected {want}")
    if model["params"].size != mlp.num_params(want):
        raise ModelError(f"model {model['model_id']} has the wrong number of weights")


def init_params(spark, layers: list[int], seed: int = 42):
    """The seeded starting model as a one-row model table (layers, params):
    kernel entry (i, j) of layer l is (2*H(seed,'w',l,i,j)/2**32 - 1) *
    sqrt(6/(in+out)), biases are 0. Entries are computed by Spark from
    ``spark.range`` and gathered once in index order (the row is as large as
    the network, not the data)."""
    from inkshard.functions.columns import portable_hash

    parts, offset = [], 0
    for l, (a, b) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        limit = float(np.sqrt(6.0 / (a + b)))
        i = (F.col("id") / F.lit(b)).cast("long")
        j = F.col("id") % F.lit(b)
        w = (F.lit(2.0) * portable_hash(seed, "w", l, i, j) / F.lit(2.0**32) - F.lit(1.0)) * F.lit(limit)
        parts.append(spark.range(a * b).select((F.col("id") + F.lit(offset)).alias("k"), w.alias("w")))
        offset += a * b
        parts.append(spark.range(b).select((F.col("id") + F.lit(offset)).alias("k"), F.lit(0.0).alias("w")))
        offset += b
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    gathered = values.agg(F.sort_array(F.collect_list(F.struct("k", "w"))).alias("kw"))
    return gathered.select(
        F.array(*[F.lit(int(x)) for x in layers]).alias("layers"),
        F.transform("kw", lambda s: s["w"]).alias("params"),
    )
