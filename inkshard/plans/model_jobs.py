"""Jobs that judge and renew capture classifiers: cross-validation over writers, training
without labels that look wrong, and regular retraining of every dataset's model."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.functions.columns import portable_hash
from inkshard.operators import captures
from inkshard.operators.ranking import dense_index
from inkshard.operators.scoring import passes, predict, score_all
from inkshard.plans import training
from inkshard.plans.folder_jobs import HIDDEN
from inkshard.session import job_dir, qualified, read_table, stored
from inkshard.sources.attempts import first_committed, subfolders, write_once


def cross_validate_by_writer(spark: SparkSession, root: str, dataset: str = "postal-forms", folds: int = 5, shards: int = 4,
                             rounds: int = 10, seed: int = 42, lr: float = 0.001, batch_size: int = 32) -> DataFrame:
    """How well the classifier reads people it was not trained on.

    Writers are dealt to folds by a hash, so none is in two. For every fold a model is
    trained on the others' labelled training captures and scored on the fold's own. The
    captures are prepared and stored once; the models train side by side in the same
    jobs. Captures of unknown writers are left out, as they could be anyone's. A fold
    with no captures, or too few others to train on, has no scores."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    rows = captures.pairs_with_writer(images, labels).where(
        (F.col("dataset") == dataset) & (F.col("split") == "train") & F.col("writer_id").isNotNull())
    fold = (portable_hash(seed, "v", F.col("writer_id")) % folds).cast("long")
    out_dir = job_dir(spark, "cross_validate_by_writer", fresh=True)
    rows = stored(rows.select("position", "writer_id", "label", "pixels", (F.col("height") * F.col("width")).alias("size"),
                              F.struct("height", "width").alias("shape"), fold.alias("fold")), f"{out_dir}/samples")
    stats = {r["fold"]: r for r in rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("writer_id").alias("writers"), F.min("shape").alias("least"),
        F.max("shape").alias("most"), F.max("size").alias("size")).collect()}
    if len({r[c] for r in stats.values() for c in ("least", "most")}) > 1:
        raise ValueError(f"dataset {dataset!r} mixes image sizes")
    total = sum(r["n"] for r in stats.values())
    others = {f: total - (stats[f]["n"] if f in stats else 0) for f in range(folds)}
    runs = [f for f in range(folds) if f in stats and others[f] >= shards]
    scores = {}
    if runs:
        specs = [training.RunSpec(run=f, layers=[stats[f]["size"], *HIDDEN], shards=shards, seed=seed, lr=lr, batch_size=batch_size,
                                  meta={"dataset": dataset}) for f in runs]
        result = fit_without_fold(rows, rows.withColumn("run", F.col("fold")), specs, rounds, others)
        training.write_outputs(spark, result, specs, out_dir)
        scores = {run: (loss, accuracy) for run, r, loss, accuracy in result.history if r == rounds}
    return spark.createDataFrame(
        [(f, stats[f]["writers"] if f in stats else 0, stats[f]["n"] if f in stats else 0, others[f], *scores.get(f, (None, None)))
         for f in range(folds)], "fold int, writers long, test_rows long, train_rows long, loss double, accuracy double")


def fit_without_fold(rows: DataFrame, test: DataFrame | None, specs: list[training.RunSpec], rounds: int, counts: dict) -> training.FitResult:
    """Train the model of every fold, which its run names, on the rows of all other folds,
    in the order of their positions. ``counts`` holds the number of those rows."""
    models = F.array(*(F.lit(s.run).cast("long") for s in specs))
    train = rows.select("position", "label", "pixels", F.explode(F.filter(models, lambda run: run != F.col("fold"))).alias("run"))
    return training.fit(dense_index(train, ["run"], "position"), test, specs, rounds=rounds, counts={s.run: counts[s.run] for s in specs})


def train_on_cleaned_labels(spark: SparkSession, root: str, dataset: str = "postal-forms", folds: int = 5, shards: int = 4,
                            rounds: int = 10, seed: int = 42, lr: float = 0.001, batch_size: int = 32,
                            out_dir: str | None = None) -> DataFrame:
    """Whether a classifier gets better when training labels that look wrong are left out.

    Training captures are dealt to folds, and each is read by a model that was trained on
    the other folds. Its label is suspect if that model gives another digit more than half
    of the probability. Two models are then trained side by side, on all rows and on those
    that are not suspect, and scored on all test captures. Suspects and the model of the
    cleaned labels are stored in ``out_dir``."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    out_dir = qualified(spark, out_dir) or job_dir(spark, "train_on_cleaned_labels", fresh=True)
    fold = F.when(F.col("split") == "train", (portable_hash(seed, "v", F.col("position")) % folds).cast("long"))
    rows = stored(captures.pair_images_labels(images, labels).where(F.col("dataset") == dataset).select(
        "split", "position", "image_id", "label", "pixels", "height", "width", fold.alias("fold")), f"{out_dir}/samples")
    sizes = rows.agg(F.min(F.struct("height", "width")).alias("least"), F.max(F.struct("height", "width")).alias("most")).first()
    if sizes["least"] != sizes["most"]:
        raise ValueError(f"dataset {dataset!r} mixes image sizes")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    held = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
    total = sum(held.values())
    spec = lambda run: training.RunSpec(run=run, layers=[sizes["least"]["height"] * sizes["least"]["width"], *HIDDEN], shards=shards,
                                        seed=seed, lr=lr, batch_size=batch_size, meta={"dataset": dataset})

    judges = [spec(f) for f, n in sorted(held.items()) if total - n >= shards]
    judged = train.select("position", "image_id", "label", F.lit(0).alias("digit"), F.lit(0.0).alias("probability")).where("false")
    if judges:
        models = fit_without_fold(train, None, judges, rounds, {f: total - n for f, n in held.items()}).params
        for s in judges:
            read = predict(train.where(F.col("fold") == s.run), {"layers": s.layers, "params": models[s.run]}, ["position", "image_id", "label"])
            judged = judged.unionByName(read.select("position", "image_id", "label", F.col("prediction").alias("digit"),
                                                    F.array_max("probability").alias("probability")))
    suspects = stored(judged.where("digit <> label and probability > 0.5"), f"{out_dir}/suspects")

    counts = {0: total, 1: total - suspects.count()}
    finals = [spec(run) for run, n in counts.items() if n >= shards]
    scores = {}
    if finals:
        kept = train.join(suspects.select("position", F.lit(True).alias("suspect")), "position", "left")
        runs = lambda *which: F.explode(F.array(*(F.lit(run).cast("long") for run in which))).alias("run")
        both = kept.select("position", "label", "pixels", "suspect", runs(*(s.run for s in finals))).where("run = 0 or suspect is null")
        result = training.fit(dense_index(both, ["run"], "position"), test.select("label", "pixels", runs(*(s.run for s in finals))),
                              finals, rounds=rounds, counts=counts)
        training.write_outputs(spark, result, [s for s in finals if s.run == 1], out_dir)
        scores = {run: (loss, accuracy) for run, r, loss, accuracy in result.history if r == rounds}
    return spark.createDataFrame([(name, counts[run], *scores.get(run, (None, None))) for run, name in enumerate(("all", "cleaned"))],
                                 "labels string, train_rows long, loss double, accuracy double")


def refresh_dataset_models(spark: SparkSession, root: str, shards: int = 4, rounds: int = 10, seed: int = 42, lr: float = 0.001,
                           batch_size: int = 32, store_dir: str | None = None) -> DataFrame:
    """Train a new model for every capture dataset and image size, and store it if it reads
    the test captures better than the best stored one.

    The store only grows: a winner is a new model row in a folder named by its id, and
    what was stored stays as it is. Give the same ``store_dir`` to every run to let new
    models compete with earlier winners too. All datasets train side by side, as many at
    a time as fit one broadcast."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    models = read_table(spark, root, "model_params")
    out_dir = job_dir(spark, "refresh_dataset_models", fresh=True)
    store = qualified(spark, store_dir) or f"{out_dir}/models"
    earlier = [first_committed(f"{store}/{name}") for name in subfolders(store, "model=")]
    if any(earlier):
        models = models.unionByName(spark.read.schema(models.schema).parquet(*filter(None, earlier)))
    group = ["dataset", "height", "width"]
    rows = stored(captures.pair_images_labels(images, labels), f"{out_dir}/samples")
    counts = rows.groupBy(*group).agg(F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")).orderBy(*group).collect()
    numbers = spark.createDataFrame([(*(r[c] for c in group), i) for i, r in enumerate(counts)], "dataset string, height int, width int, run long")
    rows = rows.join(F.broadcast(numbers), group)
    test = rows.where(F.col("split") == "test")

    ranked = score_all(test.select(F.col("run").cast("string").alias("dataset"), "height", "width", "label", "pixels"),
                       models.where(F.element_at("layers", -1) == HIDDEN[-1]))
    best = ranked.groupBy("dataset").agg(F.min(F.struct("loss", (-F.col("accuracy")).alias("error"), "model_id")).alias("m"))
    champions = {int(r["dataset"]): (r["m"]["model_id"], r["m"]["loss"], -r["m"]["error"]) for r in best.collect()}

    specs = {i: training.RunSpec(run=i, layers=[r["height"] * r["width"], *HIDDEN], shards=shards, seed=seed, lr=lr, batch_size=batch_size,
                                 meta={"dataset": r["dataset"]}) for i, r in enumerate(counts) if r["train"] >= shards and r["test"]}
    sizes = [(i, 8 * sum((a + 1) * b for a, b in zip(s.layers, s.layers[1:]))) for i, s in specs.items()]
    out = []
    for runs in passes(sizes, training.MAX_BROADCAST_BYTES):
        if not runs:
            continue
        train = dense_index(rows.where((F.col("split") == "train") & F.col("run").isin(runs)).select("run", "position", "label", "pixels"), ["run"], "position")
        result = training.fit(train, test.where(F.col("run").isin(runs)), [specs[i] for i in runs], rounds=rounds,
                              counts={i: counts[i]["train"] for i in runs})
        for run, r, loss, accuracy in result.history:
            if r == rounds:
                replaced = run not in champions or loss < champions[run][1]
                out.append((run, loss, accuracy, replaced))
                if replaced:
                    keep(spark, store, counts[run], specs[run], result.params[run], loss)
    found = {run: more for run, *more in out}
    return spark.createDataFrame(
        [(r["dataset"], r["height"], r["width"], r["train"], r["test"], *champions.get(i, (None,) * 3), *found.get(i, (None, None, False)))
         for i, r in enumerate(counts)],
        "dataset string, height int, width int, train_rows long, test_rows long, champion_id long, champion_loss double, "
        "champion_accuracy double, challenger_loss double, challenger_accuracy double, replaced boolean")


def keep(spark: SparkSession, store: str, group, spec: training.RunSpec, params, loss: float) -> None:
    """Store a model under an id that stands for its weights, once."""
    number = int(hashlib.md5(params.tobytes()).hexdigest()[:15], 16)
    name = f"{group['dataset']}-{group['height']}x{group['width']}"
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    write_once(spark.createDataFrame(
        [(number, name, spec.layers, now, f"test loss {loss:.6f}", [float(v) for v in params])],
        "model_id long, name string, layers array<int>, created_at timestamp, note string, params array<double>"), f"{store}/model={number}")
