"""Scoring stored models on captures.

The forward pass runs in ``mapInArrow`` tasks, one NumPy matrix product per
layer and Arrow batch, with the weights broadcast (their size is bounded by the
network, and checked). Everything after the forward pass (losses, confusion
counts, rankings) is ordinary Spark aggregation.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions import mlp
from inkshard.functions.arrays import features_of, list_array
from inkshard.operators import captures, models as model_ops

# Upper bound on the weights broadcast for one scoring pass.
MAX_MODEL_BYTES = 256 * 1024 * 1024


def _predict_fn(bc, keep: list[str], with_label: bool):
    def run(batches):
        model = bc.value
        wb = mlp.unpack(model["params"], model["layers"])
        for batch in batches:
            if batch.num_rows == 0:
                continue
            p = mlp.forward(features_of(batch), wb)[-1]
            out = {k: batch.column(k) for k in keep}
            out["probability"] = list_array(p)
            out["prediction"] = pa.array(np.argmax(p, axis=1).astype(np.int32))
            if with_label:
                y = batch.column("label").to_numpy().astype(np.int64)
                out["loss"] = pa.array(mlp.row_losses(p, y))
            yield pa.RecordBatch.from_pydict(out)

    return run


def predict(df: DataFrame, model: dict, keep: list[str]) -> DataFrame:
    """Rows of ``df`` (with ``pixels`` or ``features``) scored by ``model``:
    the ``keep`` columns, probability and first-argmax prediction, plus the
    clipped cross-entropy ``loss`` when a ``label`` column is present."""
    if model["params"].nbytes > MAX_MODEL_BYTES:
        raise model_ops.ModelError("model too large to broadcast")
    spark = df.sparkSession
    with_label = "label" in df.columns
    x_col = "features" if "features" in df.columns else "pixels"
    cols = list(dict.fromkeys(keep + ([] if "label" in keep or not with_label else ["label"]) + [x_col]))
    src = df.select(*cols)
    fields = [src.schema[k] for k in keep]
    fields += [T.StructField("probability", T.ArrayType(T.DoubleType())), T.StructField("prediction", T.IntegerType())]
    if with_label:
        fields.append(T.StructField("loss", T.DoubleType()))
    bc = spark.sparkContext.broadcast({"params": model["params"], "layers": model["layers"]})
    return src.mapInArrow(_predict_fn(bc, keep, with_label), T.StructType(fields))


def fitting(df: DataFrame, model: dict) -> DataFrame:
    return df.where(F.col("height") * F.col("width") == F.lit(model["layers"][0]))


def predict_digits(images: DataFrame, models: DataFrame, model_id: int) -> DataFrame:
    """Class probabilities and predicted digit of every clean capture whose
    size fits the model."""
    model = model_ops.load_model(models, model_id)
    caps = fitting(captures.clean_captures(images), model)
    return predict(caps, model, ["dataset", "split", "position", "image_id"])


def labelled_predictions(images, labels, models, model_id, dataset, split="test") -> DataFrame:
    model = model_ops.load_model(models, model_id)
    pairs = captures.pairs_with_writer(images, labels).where(
        (F.col("dataset") == dataset) & (F.col("split") == split)
    )
    return predict(fitting(pairs, model), model, ["dataset", "position", "image_id", "writer_id", "label"])


def evaluate_model(images, labels, models, model_id, dataset, split="test") -> DataFrame:
    """n, mean clipped cross-entropy and accuracy of one model on one dataset's
    labelled captures of a split (null metrics when there are none)."""
    p = labelled_predictions(images, labels, models, model_id, dataset, split)
    return p.agg(
        F.count("*").alias("n"),
        F.avg("loss").alias("loss"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion_matrix(images, labels, models, model_id, dataset, split="test") -> DataFrame:
    p = labelled_predictions(images, labels, models, model_id, dataset, split)
    return p.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def per_class_accuracy(images, labels, models, model_id, dataset, split="test", num_classes=10) -> DataFrame:
    """Support, predictions, recall and precision for every class 0..9."""
    p = labelled_predictions(images, labels, models, model_id, dataset, split)
    spark = p.sparkSession
    by_label = p.groupBy(F.col("label").alias("class")).agg(
        F.count("*").alias("support"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct")
    )
    by_pred = p.groupBy(F.col("prediction").alias("class")).agg(F.count("*").alias("predicted"))
    classes = spark.range(num_classes).select(F.col("id").cast("int").alias("class"))
    out = classes.join(by_label, "class", "left").join(by_pred, "class", "left").select(
        "class",
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
        F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
    )
    return out.select(
        "*",
        F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"),
        F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
    )


def per_writer_accuracy(images, labels, models, model_id, dataset, split="test") -> DataFrame:
    """Accuracy and loss per writer; the aggregate combines partial counts on
    every executor, so a writer holding a large share of rows is not a hot task."""
    p = labelled_predictions(images, labels, models, model_id, dataset, split)
    correct = (F.col("prediction") == F.col("label")).cast("long")
    return p.groupBy("writer_id").agg(
        F.count("*").alias("n"), F.sum(correct).alias("correct"), F.avg("loss").alias("loss")
    ).select("writer_id", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"), "loss")


def misclassified_top_k(images, labels, models, model_id, dataset, split="test", k=20) -> DataFrame:
    """The k most confident wrong predictions, ranked 1..k. The top k is taken
    per partition first and merged, so only k rows per task move."""
    p = labelled_predictions(images, labels, models, model_id, dataset, split)
    wrong = p.where(F.col("prediction") != F.col("label")).select(
        "image_id", "position", "label", "prediction",
        F.array_max("probability").alias("confidence"),
        F.element_at("probability", F.col("label") + 1).alias("label_probability"),
    )
    top = wrong.orderBy(F.col("confidence").desc(), F.col("image_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("confidence").desc(), F.col("image_id").asc())).cast("int"))
    return ranked.select("rank", "image_id", "position", "label", "prediction", "confidence", "label_probability")


EVAL_PARTIAL = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("correct", T.LongType()),
])


def _eval_all_fn(bc):
    def run(batches):
        models = bc.value
        acc = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            size = (batch.column("height").to_numpy() * batch.column("width").to_numpy()).astype(np.int64)
            datasets = np.asarray(batch.column("dataset").to_pylist(), dtype=object)
            for s in np.unique(size):
                part = batch.filter(pa.array(size == s))
                fit = [m for m in models if m["layers"][0] == s]
                if not fit:
                    continue
                x = features_of(part)
                y = part.column("label").to_numpy().astype(np.int64)
                ds = datasets[size == s]
                for m in fit:
                    p = mlp.forward(x, mlp.unpack(m["params"], m["layers"]))[-1]
                    losses = mlp.row_losses(p, y)
                    correct = mlp.row_correct(p, y)
                    for d in np.unique(ds):
                        sel = ds == d
                        key = (m["model_id"], d)
                        n0, l0, c0 = acc.get(key, (0, 0.0, 0))
                        acc[key] = (n0 + int(sel.sum()), l0 + float(losses[sel].sum()), c0 + int(correct[sel].sum()))
        if acc:
            keys = sorted(acc)
            yield pa.RecordBatch.from_pydict({
                "model_id": pa.array([k[0] for k in keys], pa.int64()),
                "dataset": pa.array([k[1] for k in keys], pa.string()),
                "n": pa.array([acc[k][0] for k in keys], pa.int64()),
                "loss_sum": pa.array([acc[k][1] for k in keys], pa.float64()),
                "correct": pa.array([acc[k][2] for k in keys], pa.int64()),
            })

    return run


def passes(sizes: list[tuple[int, int]], most: int) -> list[list[int]]:
    """Ids in runs whose sizes (id, bytes) add up to ``most`` or less, or that hold one."""
    out, held = [[]], 0
    for key, size in sizes:
        if out[-1] and held + size > most:
            out.append([])
            held = 0
        out[-1].append(key)
        held += size
    return out


def score_all(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Loss and accuracy of every valid model on every ``dataset`` of labelled images
    whose size fits it. Models are broadcast, in as many passes as their size needs."""
    spark = pairs.sparkSession
    valid = model_ops.valid_models(models).select("model_id", "layers", "params")
    sizes = valid.select("model_id", 8 * F.size("params")).orderBy("model_id").collect()
    parts = []
    for ids in passes(sizes, MAX_MODEL_BYTES):
        bc = spark.sparkContext.broadcast([
            {"model_id": int(r["model_id"]), "layers": [int(x) for x in r["layers"]], "params": np.asarray(r["params"], dtype=np.float64)}
            for r in valid.where(F.col("model_id").isin(ids)).collect()])
        parts.append(pairs.select("dataset", "height", "width", "label", "pixels").mapInArrow(_eval_all_fn(bc), EVAL_PARTIAL))
    return reduce(DataFrame.unionByName, parts).groupBy("model_id", "dataset").agg(
        F.sum("n").alias("n"), F.sum("loss_sum").alias("_l"), F.sum("correct").alias("_c")
    ).where(F.col("n") > 0).select(
        "model_id", "dataset", "n", (F.col("_l") / F.col("n")).alias("loss"), (F.col("_c") / F.col("n")).alias("accuracy")
    )


def evaluate_all_models(images, labels, models) -> DataFrame:
    """Every valid model on every dataset's labelled test captures of fitting size."""
    return score_all(captures.pair_images_labels(images, labels).where(F.col("split") == "test"), models)


def select_best_model(images, labels, models) -> DataFrame:
    """Per dataset the model with the lowest test loss (ties: higher accuracy,
    then smaller id) and how many models were scored."""
    scored = evaluate_all_models(images, labels, models)
    best = scored.groupBy("dataset").agg(
        F.min_by(F.struct("model_id", "loss", "accuracy"), F.struct("loss", -F.col("accuracy"), "model_id")).alias("b"),
        F.count("*").cast("int").alias("candidates"),
    )
    names = models.select("model_id", "name")
    return best.select("dataset", F.col("b.model_id").alias("model_id"), F.col("b.loss").alias("loss"),
                       F.col("b.accuracy").alias("accuracy"), "candidates").join(names, "model_id").select(
        "dataset", "model_id", "name", "loss", "accuracy", "candidates"
    )
