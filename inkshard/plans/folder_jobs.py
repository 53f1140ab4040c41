"""Jobs over landing folders of IDX files: loading, caching, training,
restartable training, sweeps, fine-tuning and evaluation.

Every job takes the session and the folder holding the input tables (``root``)
and returns a DataFrame. Jobs that train are eager: they run their rounds, store
their outputs under the shared folder and return the stored result table.
"""

from __future__ import annotations

import hashlib
import json
import time
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.operators import datasets, models as model_ops, reports
from inkshard.plans import training
from inkshard.plans.training import RunSpec
from inkshard.session import job_dir, qualified, read_table
from inkshard.sources import idx
from inkshard.sources.attempts import first_committed, write_attempt, write_once

HIDDEN = (50, 10)


def pick_folder(files: DataFrame, shards: int = 1, batch: int = 32) -> str:
    """First folder, in name order, whose train and test splits are both usable
    and whose training set can be cut into ``shards`` shards.

    Candidates (folders holding the four standard file names) come from a scan
    of the path column alone; they are then validated a batch at a time with a
    path filter pushed into the scan, so only candidate files' bytes are read."""
    from inkshard.functions.columns import file_name, folder_of

    names = [idx.TRAIN_IMAGES, idx.TRAIN_LABELS, idx.TEST_IMAGES, idx.TEST_LABELS]
    candidates = (
        files.select(folder_of("path").alias("folder"), file_name("path").alias("name"))
        .where(F.col("name").isin(*names)).groupBy("folder")
        .agg(F.count_distinct("name").alias("k")).where(F.col("k") == 4).select("folder")
    )
    last = None
    while True:
        page = candidates if last is None else candidates.where(F.col("folder") > F.lit(last))
        chunk = [r["folder"] for r in page.orderBy("folder").limit(batch).collect()]
        if not chunk:
            break
        last = chunk[-1]
        found = datasets.header_rows(files, [f"{f}/{n}" for f in chunk for n in names])
        for folder in chunk:
            try:
                facts = datasets.check_header_rows(found, folder)["facts"]
            except datasets.InvalidInput:
                continue
            if facts["train_images"]["n"] >= shards and facts["test_images"]["n"] >= 1:
                return folder
    raise datasets.InvalidInput("no landing folder is ready for training")


def _folder_data(files: DataFrame, folder: str, copies: int):
    checked = datasets.check_folder(files, folder, copies)
    records = {split: datasets.folder_records(files, folder, copies, checked, (split,)) for split in ("train", "test")}
    facts = checked["facts"]["train_images"]
    layers = [int(facts["height"]) * int(facts["width"]), *HIDDEN]
    return records, layers, checked


def _n_train(checked: dict) -> int:
    """Training records of a checked folder, from its header."""
    return int(checked["facts"]["train_images"]["n"])


def _tagged(records: dict[str, DataFrame], split: str, runs: list[int]) -> DataFrame:
    rows = records[split].select("sample_id", "label", "pixels")
    if len(runs) == 1:
        return rows.withColumn("run", F.lit(runs[0]).cast("long"))
    return rows.withColumn("run", F.explode(F.array(*[F.lit(r).cast("long") for r in runs])))


def _history_df(spark: SparkSession, path: str, with_run: bool = False) -> DataFrame:
    df = spark.read.parquet(path)
    cols = (["run"] if with_run else []) + ["round", "loss", "accuracy"]
    return df.select(*cols)


def load_dataset(spark: SparkSession, root: str, folder: str | None = None, copies: int = 1) -> DataFrame:
    """A folder's train and test sets as prepared samples: features scaled to
    [0, 1], one-hot targets and a split column. Invalid files raise an error
    naming the file."""
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files)
    return datasets.load_dataset(files, folder, copies)


def train_digit_classifier(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    copies: int = 1,
    shards: int = 4,
    rounds: int = 10,
    seed: int = 42,
    lr: float = 0.001,
    batch_size: int = 32,
    out_dir: str | None = None,
) -> DataFrame:
    """Train the classifier on a landing folder by shard-wise training and
    weight averaging; returns the test loss and accuracy after every round.
    The history and the final model are stored under ``out_dir``."""
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, copies)
    spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, batch_size=batch_size,
                   meta={"folder": folder, "copies": copies})
    result = training.fit(_tagged(records, "train", [0]), _tagged(records, "test", [0]), [spec], rounds=rounds,
                          counts={0: _n_train(checked)})
    out_dir = qualified(spark, out_dir) or job_dir(spark, "train_digit_classifier", fresh=True)
    history_path, _ = training.write_outputs(spark, result, [spec], out_dir)
    return _history_df(spark, history_path)


def train_with_shard_validation(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    copies: int = 1,
    shards: int = 4,
    rounds: int = 10,
    seed: int = 42,
    lr: float = 0.001,
    batch_size: int = 32,
    out_dir: str | None = None,
) -> DataFrame:
    """Train like ``train_digit_classifier`` and score every shard's own model on the
    whole test set before averaging, to see which shards learn badly.

    Returns one row per round and shard. The averaged model's history and the final
    model are stored under ``out_dir``."""
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, copies)
    spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, batch_size=batch_size,
                   meta={"folder": folder, "copies": copies})
    test = _tagged(records, "test", [0]).withColumn("folder", F.lit(folder)).persist()
    out_dir = qualified(spark, out_dir) or job_dir(spark, "train_with_shard_validation", fresh=True)

    def validate(r, results):
        models = results.withColumns({"folder": F.lit(folder), "layers": F.lit(layers)})
        scores = reports.score_models(models, ["shard"], test).select(
            "shard", F.col("loss").alias("val_loss"), F.col("accuracy").alias("val_accuracy"))
        results.select(F.lit(r).alias("round"), "shard", "n", "train_loss", "train_accuracy").join(
            scores, "shard").write.parquet(f"{out_dir}/shards/part={r}")

    try:
        result = training.fit(_tagged(records, "train", [0]), test, [spec], rounds=rounds,
                              counts={0: _n_train(checked)}, on_shards=validate)
    finally:
        test.unpersist()
    training.write_outputs(spark, result, [spec], out_dir)
    return spark.read.parquet(f"{out_dir}/shards").select(
        "round", "shard", "n", "train_loss", "train_accuracy", "val_loss", "val_accuracy")


def train_shard_round(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    model_id: int | None = None,
    shards: int = 4,
    round_no: int = 1,
    seed: int = 42,
    lr: float = 0.001,
    batch_size: int = 32,
) -> DataFrame:
    """One round as each trainer task runs it: every shard trains one epoch
    from a stored model; returns each shard's weights and running metrics."""
    files = read_table(spark, root, "idx_files")
    models = read_table(spark, root, "model_params")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, 1)
    model_id = model_id if model_id is not None else model_ops.pick_model(models, layers[0], HIDDEN)
    model = model_ops.load_model(models, model_id)
    model_ops.check_layers(model, layers[0], HIDDEN)
    spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, batch_size=batch_size)
    sharded, _ = training.shard_samples(_tagged(records, "train", [0]), [spec], {0: _n_train(checked)})
    results, broadcasts = training.train_round(sharded, {0: model["params"]}, [spec], round_no)
    path = job_dir(spark, "train_shard_round", fresh=True)
    try:
        results.drop("run").write.parquet(path)
    finally:
        training.release(broadcasts)
    return spark.read.parquet(path).select("shard", "n", "train_loss", "train_accuracy", "params")


def evaluate_model_on_folder(
    spark: SparkSession, root: str, folder: str | None = None, model_id: int | None = None
) -> DataFrame:
    """Test loss and accuracy of a stored model on a folder's t10k files; the
    folder need not hold training files."""
    files = read_table(spark, root, "idx_files")
    models = read_table(spark, root, "model_params")
    folder = folder or pick_folder(files)
    checked = datasets.check_folder(files, folder, splits=("test",))
    records = {"test": datasets.folder_records(files, folder, checked=checked)}
    facts = checked["facts"]["test_images"]
    layers = [int(facts["height"]) * int(facts["width"])]
    model_id = model_id if model_id is not None else model_ops.pick_model(models, layers[0], HIDDEN)
    model = model_ops.load_model(models, model_id)
    if model["layers"][0] != layers[0]:
        raise model_ops.ModelError(f"model {model_id} expects {model['layers'][0]} inputs, images have {layers[0]}")
    metrics = training.evaluate_params(_tagged(records, "test", [0]), {0: model["params"]}, {0: model["layers"]})
    n, loss, acc = metrics[0]
    return spark.createDataFrame([(n, loss, acc)], "n long, loss double, accuracy double")


def _sweep(spark, root, folder, specs_of, label_schema, label_of, rounds=10, shards=1):
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, 1)
    n_train = int(checked["facts"]["train_images"]["n"])
    specs = specs_of(layers, n_train)
    runs = [s.run for s in specs]
    result = training.fit(_tagged(records, "train", runs), _tagged(records, "test", runs), specs, rounds=rounds,
                          counts=dict.fromkeys(runs, n_train))
    last = {run: (loss, acc) for run, r, loss, acc in result.history if r == rounds}
    rows = [label_of(s, n_train) + last[s.run] for s in specs]
    out = job_dir(spark, "sweep", fresh=True)
    spark.createDataFrame(rows, label_schema).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def shard_count_sweep(spark: SparkSession, root: str, folder: str | None = None, rounds: int = 10) -> DataFrame:
    """Final test loss and accuracy of the folder trained with 1, 2, 4 and 8
    shards (counts above the number of training records are left out). All
    shard counts train side by side in the same Spark jobs."""
    def specs_of(layers, n):
        return [RunSpec(run=p, layers=layers, shards=p) for p in (1, 2, 4, 8) if p <= n]

    return _sweep(
        spark, root, folder, specs_of,
        "shards int, rows_used long, loss double, accuracy double",
        lambda s, n: (s.shards, (n // s.shards) * s.shards), rounds,
    )


def learning_rate_sweep(spark: SparkSession, root: str, folder: str | None = None, rounds: int = 10) -> DataFrame:
    """Final test loss and accuracy at learning rates 0.0005, 0.001, 0.01 and 0.05."""
    rates = (0.0005, 0.001, 0.01, 0.05)

    def specs_of(layers, n):
        return [RunSpec(run=i, layers=layers, shards=4, lr=r) for i, r in enumerate(rates)]

    return _sweep(
        spark, root, folder, specs_of, "rate double, loss double, accuracy double",
        lambda s, n: (s.lr,), rounds, shards=4,
    )


def training_throughput(spark: SparkSession, root: str, folder: str | None = None, copies: int = 1, rounds: int = 10,
                        seed: int = 42, shard_counts: tuple[int, ...] = (1, 2, 4)) -> DataFrame:
    """How fast the classifier trains: the measured seconds of every round, and training
    rows a second, for several numbers of shards.

    Each number is timed twice: once reading and preparing the samples from the files in
    every round, once holding them from the first round on, which then bears that cost.
    A round ends when its averaged model is scored. Losses do not depend on holding."""
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files, max(shard_counts))
    records, layers, checked = _folder_data(files, folder, copies)
    n, out = _n_train(checked), []
    for shards in (s for s in shard_counts if s <= n):
        shard = F.least(F.floor(F.col("sample_id") / (n // shards)), F.lit(shards - 1)).cast("int")
        spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed)
        for cached in (False, True):
            train, test = _tagged(records, "train", [0]).repartitionById(shards, shard), _tagged(records, "test", [0])
            if cached:
                train, test = train.persist(), test.persist()
            weights = None
            for r in range(1, rounds + 1):
                begin = time.perf_counter()
                result = training.fit(train, test, [spec], rounds=r, start_round=r, initial=weights, counts={0: n},
                                      placed=True, keep=False)
                seconds, weights = time.perf_counter() - begin, result.params
                (_, _, loss, accuracy), rows = result.history[0], n // shards * shards
                out.append((shards, cached, r, rows, seconds, rows / seconds, loss, accuracy))
            if cached:
                train.unpersist()
                test.unpersist()
    return spark.createDataFrame(out, "shards int, cached boolean, round int, rows long, seconds double, rows_per_second double, "
                                      "loss double, accuracy double")


def fine_tune_model(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    model_id: int | None = None,
    rounds: int = 3,
    shards: int = 4,
    seed: int = 42,
    store_dir: str | None = None,
) -> DataFrame:
    """Continue training a stored checkpoint on a folder. Round 0 reports the
    checkpoint's own test metrics; the tuned model is stored as a new model row
    in a folder named by its id, leaving the original unchanged. The id stands for
    the inputs and settings, so a repeated run does not store the model again."""
    files = read_table(spark, root, "idx_files")
    models = read_table(spark, root, "model_params")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, 1)
    model_id = model_id if model_id is not None else model_ops.pick_model(models, layers[0], HIDDEN)
    model = model_ops.load_model(models, model_id)
    model_ops.check_layers(model, layers[0], HIDDEN)
    spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, init=model["params"])
    result = training.fit(
        _tagged(records, "train", [0]), _tagged(records, "test", [0]), [spec], rounds=rounds, report_start=True,
        counts={0: _n_train(checked)},
    )
    out_dir = job_dir(spark, "fine_tune_model", fresh=True)
    history_path, _ = training.write_outputs(spark, result, [spec], out_dir)
    store = qualified(spark, store_dir) or job_dir(spark, "tuned_models")
    digest = _input_key(checked, {"model": model_id, "rounds": rounds, "shards": shards, "seed": seed})
    new_id = int(digest[:15], 16)
    write_once(spark.createDataFrame(
        [(new_id, f"{model['name']}-tuned", layers, datetime.now(timezone.utc).replace(tzinfo=None),
          f"fine-tuned from {model_id} on {folder}", [float(v) for v in result.params[0]])],
        "model_id long, name string, layers array<int>, created_at timestamp, note string, params array<double>",
    ), f"{store}/model={new_id}")
    return _history_df(spark, history_path)


def _input_key(checked: dict, extra: dict) -> str:
    facts = checked["facts"]
    parts = [
        (facts[r]["path"], int(facts[r]["length"]), str(facts[r]["modified_at"]))
        for r in ("train_images", "train_labels", "test_images", "test_labels")
    ]
    return hashlib.md5(json.dumps([parts, extra], sort_keys=True).encode()).hexdigest()


def resume_training_after_stop(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    copies: int = 1,
    shards: int = 4,
    rounds: int = 10,
    seed: int = 42,
    lr: float = 0.001,
    batch_size: int = 32,
    state_dir: str | None = None,
    max_rounds_per_start: int | None = None,
) -> DataFrame:
    """The flagship training made restartable.

    After every round the global weights and that round's metrics are written
    as one record table; a record counts only once its commit marker exists, so
    a stop mid-write leaves no half record. A new start resumes after the last
    complete record (the state folder is keyed by the input files and settings)
    and the final history holds exactly one row per round. With
    ``max_rounds_per_start`` a start runs at most that many rounds and stops.
    """
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files, shards)
    records, layers, checked = _folder_data(files, folder, copies)
    settings = {"folder": folder, "copies": copies, "shards": shards, "seed": seed, "lr": lr,
                "batch_size": batch_size, "layers": layers}
    state = qualified(spark, state_dir) or job_dir(spark, "resume", _input_key(checked, settings))
    done = completed_rounds(state, rounds)
    start = max(done, default=0) + 1
    initial = None
    if done:
        row = spark.read.parquet(first_committed(f"{state}/round={max(done):05d}")).first()
        initial = {0: np.asarray(row["params"], dtype=np.float64)}
    last = rounds if max_rounds_per_start is None else min(rounds, start - 1 + max_rounds_per_start)
    spec = RunSpec(run=0, layers=layers, shards=shards, seed=seed, lr=lr, batch_size=batch_size)

    def record(r, weights, metrics):
        n, loss, acc = metrics[0]
        write_once(spark.createDataFrame(
            [(r, loss, acc, [float(v) for v in weights[0]])],
            "round int, loss double, accuracy double, params array<double>",
        ).coalesce(1), f"{state}/round={r:05d}")

    if start <= last:
        training.fit(
            _tagged(records, "train", [0]), _tagged(records, "test", [0]), [spec],
            rounds=last, start_round=start, initial=initial, on_round=record, counts={0: _n_train(checked)},
        )
    done = completed_rounds(state, rounds)
    paths = [first_committed(f"{state}/round={r:05d}") for r in sorted(done)]
    if not paths:
        return spark.createDataFrame([], "round int, loss double, accuracy double")
    return spark.read.parquet(*paths).select("round", "loss", "accuracy")


def completed_rounds(state: str, rounds: int) -> list[int]:
    """Rounds 1..k whose records are committed, stopping at the first gap."""
    out = []
    for r in range(1, rounds + 1):
        if first_committed(f"{state}/round={r:05d}") is None:
            break
        out.append(r)
    return out


def cache_prepared_samples(
    spark: SparkSession, root: str, folder: str | None = None, copies: int = 1, cache_dir: str | None = None
) -> DataFrame:
    """Prepared train and test samples of a folder, stored once and reused.

    The stored table lives under a key made of the four files' paths, lengths
    and modification times and the copies k; it is reused only when a committed
    attempt exists, and any change of an input file gives a new key, so a stale
    table is never read and nothing needs to be deleted.
    """
    files = read_table(spark, root, "idx_files")
    folder = folder or pick_folder(files)
    checked = datasets.check_folder(files, folder, copies)
    key = _input_key(checked, {"copies": copies})
    base = qualified(spark, cache_dir) or job_dir(spark, "prepared")
    path = f"{base}/{key}"
    stored = first_committed(path)
    if stored is None:
        records = datasets.folder_records(files, folder, copies, checked)
        prepared = datasets.prepare(records).select("split", "sample_id", "label", "features", "target")
        stored = write_attempt(prepared, path, partition_by=["split"])
    return spark.read.parquet(stored).select("split", "sample_id", "label", "features", "target")
