"""Training jobs on tables of samples rather than IDX folders: prepared
captures, stand-in samples from the shared embeddings, and a held-out digit
classifier for test captures."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.functions.columns import vector_problem
from inkshard.operators import captures
from inkshard.plans import training
from inkshard.plans.training import RunSpec
from inkshard.session import job_dir, read_table


def _history(spark, result, spec, name) -> DataFrame:
    out_dir = job_dir(spark, name, fresh=True)
    history_path, _ = training.write_outputs(spark, result, [spec], out_dir)
    return spark.read.parquet(history_path).select("round", "loss", "accuracy")


def train_on_captures(spark: SparkSession, root: str, dataset: str = "postal-forms", shards: int = 4,
                      rounds: int = 10, seed: int = 42, lr: float = 0.001, batch_size: int = 32) -> DataFrame:
    """Shard-averaged training on one capture dataset's prepared training
    samples, scored on its prepared test samples after every round."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    # The job is eager, so the prepared rows are kept for its duration: the
    # size check, the row count and the shard placement then read them once.
    prepared = captures.prepared(images, labels).where(F.col("dataset") == dataset).select(
        "split", "sample_id", "label", "pixels", "height", "width").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = prepared.where(F.col("split") == "train").agg(
            F.count("*").alias("n"), F.min(F.col("height") * F.col("width")).alias("lo"),
            F.max(F.col("height") * F.col("width")).alias("hi")).first()
        if not stats["n"] or stats["lo"] != stats["hi"]:
            raise ValueError(f"dataset {dataset!r} needs training samples of one size")
        layers = [int(stats["lo"]), 50, 10]
        rows = prepared.select("split", "sample_id", "label", "pixels", F.lit(0).cast("long").alias("run"))
        spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, batch_size=batch_size,
                       meta={"dataset": dataset})
        result = training.fit(rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test"), [spec],
                              rounds=rounds, counts={0: int(stats["n"])})
    finally:
        prepared.unpersist()
    return _history(spark, result, spec, "train_on_captures")


def embedding_samples(embeddings: DataFrame) -> DataFrame:
    """Stand-in samples: features = the embedding as doubles, label = index of
    the largest of its first ten values (first on ties), ids below 0.8*N for
    training and the rest for testing. Rows without 64 finite values cannot be
    samples and are skipped; sample ids are dense ranks by vec_id within each
    split, which equal vec_id (train) and vec_id - n_train (test) when none is
    skipped."""
    from inkshard.operators.ranking import dense_index

    n = embeddings.count()
    is_train = F.col("vec_id") < F.lit(0.8) * F.lit(n)
    feats = F.col("embedding").cast("array<double>")
    head = F.slice(feats, 1, 10)
    usable = embeddings.where(vector_problem("embedding", 64).isNull()).select(
        F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"),
        "vec_id",
        (F.array_position(head, F.array_max(head)) - 1).cast("int").alias("label"),
        feats.alias("features"),
    )
    return dense_index(usable, ["split"], "vec_id").select("split", "sample_id", "label", "features")


def train_on_embeddings(spark: SparkSession, root: str, shards: int = 4, rounds: int = 10, seed: int = 42,
                        lr: float = 0.05, batch_size: int = 32) -> DataFrame:
    """Shard-averaged training of a [64, 50, 10] network on stand-in samples
    built from the embeddings table, with a learnable label."""
    embeddings = read_table(spark, root, "embeddings")
    skipped = embeddings.select("vec_id", vector_problem("embedding", 64).alias("reason")).where("reason is not null")
    skipped.write.parquet(job_dir(spark, "train_on_embeddings_skipped", fresh=True))
    samples = embedding_samples(embeddings).withColumn("run", F.lit(0).cast("long"))
    spec = RunSpec(run=0, layers=[64, 50, 10], shards=shards, seed=seed, lr=lr, batch_size=batch_size)
    result = training.fit(samples.where(F.col("split") == "train"), samples.where(F.col("split") == "test"), [spec],
                          rounds=rounds)
    return _history(spark, result, spec, "train_on_embeddings")


def classify_test_captures(spark: SparkSession, root: str, dataset: str = "postal-forms",
                           rows_per_shard: int = 2000, rounds: int = 20, lr: float = 0.01,
                           seed: int = 42) -> DataFrame:
    """Learn a classifier from one dataset's labelled training captures only
    and predict the digit of every clean test capture, labelled or not.

    The model is the shard-averaged network trained on the training split
    (test labels never reach it); the shard count grows with the training set
    (one shard per ``rows_per_shard`` rows) so epochs stay parallel at any
    size. The model is stored with its settings so the predictions can be
    reproduced, and training is seeded, so re-runs agree."""
    from inkshard.operators import scoring

    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    prepared = captures.prepared(images, labels).where(
        (F.col("dataset") == dataset) & (F.col("split") == "train")
    ).select("sample_id", "label", "pixels", "height", "width").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = prepared.agg(F.count("*").alias("n"), F.min(F.col("height") * F.col("width")).alias("lo"),
                             F.max(F.col("height") * F.col("width")).alias("hi")).first()
        if not stats["n"] or stats["lo"] != stats["hi"]:
            raise ValueError(f"dataset {dataset!r} needs training samples of one size")
        layers = [int(stats["lo"]), 50, 10]
        train = prepared.select("sample_id", "label", "pixels", F.lit(0).cast("long").alias("run"))
        shards = max(1, int(stats["n"]) // rows_per_shard)
        spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, remainder="last")
        result = training.fit(train, None, [spec], rounds=rounds, counts={0: int(stats["n"])})
    finally:
        prepared.unpersist()
    tests = captures.clean_captures(images).where((F.col("dataset") == dataset) & (F.col("split") == "test"))
    if not tests.where(F.col("height") * F.col("width") != layers[0]).isEmpty():
        raise ValueError(f"dataset {dataset!r} has test captures of another size than its training samples")
    out_dir = job_dir(spark, "classify_test_captures", fresh=True)
    training.write_outputs(spark, result, [spec], out_dir)
    model = {"params": result.params[0], "layers": layers}
    scored = scoring.predict(tests, model, ["dataset", "position", "image_id"])
    return scored.select("dataset", "position", "image_id", "prediction")
