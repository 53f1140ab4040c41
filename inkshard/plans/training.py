"""Shard-averaged training of the dense classifier, as Spark jobs.

Each training round follows the classic model-averaging loop: every shard starts
from the global weights with a fresh Adam state, trains one epoch in a seeded
order, and the new global weights are the plain mean of the shard weights. The
test loss and accuracy of the mean are recorded after every round.

Spark plan per round:

* Samples are tagged with a contiguous ``shard`` (remainder dropped by default),
  placed with ``repartitionById`` so partition p holds exactly task p, and
  persisted once as packed bytes.
* ``sortWithinPartitions`` puts each shard in its seeded epoch order (an
  external sort, so shards larger than memory spill instead of failing), and
  ``mapInArrow`` streams the shard through one Adam epoch, holding only the
  weights and one mini-batch in memory.
* The mean is a partial + final aggregate on executors; only one weight vector
  per run returns to the driver, which broadcasts it to the next round.
* Evaluation is a ``mapInArrow`` over the persisted test rows emitting partial
  sums, then a sum aggregate.

Several independent runs (different folders, shard counts or learning rates) are
trained side by side in the same jobs: a run is just another key next to the
shard, so a sweep costs the same number of rounds as a single run.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkshard.functions import mlp
from inkshard.functions.arrays import features_of
from inkshard.functions.columns import portable_hash

# Largest total size of weights broadcast to tasks in one round.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Largest number of runs joined to samples through a broadcast configuration table.
MAX_BROADCAST_RUNS = 1_000_000


class TrainingError(ValueError):
    """Raised when parameters make training impossible (for example P > N)."""


@dataclass
class RunSpec:
    """One training run: its key in the sample tables and its settings."""

    run: int
    layers: list[int]
    shards: int = 4
    seed: int = 42
    lr: float = 0.001
    batch_size: int = 32
    remainder: str = "drop"
    init: np.ndarray | None = None
    meta: dict = field(default_factory=dict)


SHARD_RESULT = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("train_loss", T.DoubleType()),
    T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("params", T.ArrayType(T.DoubleType())),
])

EVAL_PARTIAL = T.StructType([
    T.StructField("run", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("loss_sum", T.DoubleType()),
    T.StructField("correct", T.LongType()),
])


def _check_broadcast(models: dict) -> None:
    size = sum(np.asarray(v).nbytes for v in models.values())
    if size > MAX_BROADCAST_BYTES:
        raise TrainingError(
            f"{len(models)} models of {size} bytes exceed the broadcast bound; train fewer runs at once"
        )


def shard_samples(train: DataFrame, specs: list[RunSpec], counts: dict | None = None,
                  placed: bool = False) -> tuple[DataFrame, dict]:
    """Tag rows (``run``, dense ``sample_id`` 0..N-1) with their shard and a
    global task number, and place task t in partition t, unless rows are ``placed``
    so that no shard spans partitions.

    ``counts`` gives N per run when it is already known (for IDX input, from
    the header, as the trainer sizes its shards); otherwise it is counted.
    Returns the sharded rows and per run: N, q and the first task number.
    """
    spark = train.sparkSession
    if counts is None or any(s.run not in counts for s in specs):
        counts = {r["run"]: r["count"] for r in train.groupBy("run").count().collect()}
    info, base = {}, 0
    for spec in specs:
        n = int(counts.get(spec.run, 0))
        if spec.shards < 1 or spec.shards > n:
            raise TrainingError(f"run {spec.run}: shard count {spec.shards} must lie in 1..{n}")
        if spec.remainder not in ("drop", "last"):
            raise TrainingError(f"unknown remainder rule {spec.remainder!r}")
        q = n // spec.shards
        info[spec.run] = {"n": n, "q": q, "base": base, "shards": spec.shards}
        base += spec.shards
    if len(specs) > MAX_BROADCAST_RUNS:
        raise TrainingError("too many runs for one training job")
    # One small row per run, built from the specs held on the driver, so its
    # size is known before it is broadcast.
    cfg = spark.createDataFrame(
        [(s.run, info[s.run]["q"], s.shards, info[s.run]["base"], s.seed, s.remainder == "last") for s in specs],
        "run long, q long, shards int, base int, seed int, keep_rest boolean",
    )
    shard = F.least(F.floor(F.col("sample_id") / F.col("q")), (F.col("shards") - 1).cast("long")).cast("int")
    keep = F.col("keep_rest") | (F.col("sample_id") < F.col("q") * F.col("shards"))
    x_col = "features" if "features" in train.columns else "pixels"
    if len(specs) == 1:
        # A single run needs no join: its settings become literal columns.
        only = cfg.first()
        tagged = train.where(F.col("run") == F.lit(only["run"])).select(
            "*", *[F.lit(only[c]).alias(c) for c in ("q", "shards", "base", "seed", "keep_rest")]
        )
    else:
        tagged = train.join(F.broadcast(cfg), "run")
    sharded = (
        tagged
        .where(keep)
        .select(
            (F.col("base") + shard).alias("task"),
            F.col("run").cast("long").alias("run"),
            shard.alias("shard"),
            "seed",
            "sample_id",
            "label",
            x_col,
        )
    )
    return (sharded if placed else sharded.repartitionById(max(base, 1), F.col("task"))), info


def _train_partition(params_bc, layers_bc, settings_bc):
    def run(batches):
        params = params_bc.value
        layers = layers_bc.value
        settings = settings_bc.value
        trainer, current = None, None

        def finish(key):
            n, loss, acc, w = trainer.finish()
            return pa.RecordBatch.from_pydict(
                {
                    "run": pa.array([key[0]], pa.int64()),
                    "shard": pa.array([key[1]], pa.int32()),
                    "n": pa.array([n], pa.int64()),
                    "train_loss": pa.array([loss], pa.float64()),
                    "train_accuracy": pa.array([acc], pa.float64()),
                    "params": pa.array([w.tolist()], pa.list_(pa.float64())),
                },
                schema=pa.schema([
                    ("run", pa.int64()), ("shard", pa.int32()), ("n", pa.int64()),
                    ("train_loss", pa.float64()), ("train_accuracy", pa.float64()),
                    ("params", pa.list_(pa.float64())),
                ]),
            )

        for batch in batches:
            if batch.num_rows == 0:
                continue
            tasks = batch.column("task").to_numpy()
            runs = batch.column("run").to_numpy()
            shards = batch.column("shard").to_numpy()
            x = features_of(batch)
            y = batch.column("label").to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff(tasks)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(tasks)]):
                key = (int(runs[lo]), int(shards[lo]))
                if key != current:
                    if trainer is not None:
                        yield finish(current)
                    lr, batch_size = settings[key[0]]
                    trainer = mlp.EpochTrainer(params[key[0]], layers[key[0]], lr, batch_size)
                    current = key
                trainer.feed(x[lo:hi], y[lo:hi])
        if trainer is not None:
            yield finish(current)

    return run


def _eval_partition(params_bc, layers_bc):
    def run(batches):
        params = params_bc.value
        layers = layers_bc.value
        acc = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            runs = batch.column("run").to_numpy()
            for r in np.unique(runs):
                if int(r) not in params:
                    continue
                part = batch.filter(pa.array(runs == r))
                x = features_of(part)
                y = part.column("label").to_numpy().astype(np.int64)
                p = mlp.forward(x, mlp.unpack(params[int(r)], layers[int(r)]))[-1]
                n0, l0, c0 = acc.get(int(r), (0, 0.0, 0))
                acc[int(r)] = (
                    n0 + len(y),
                    l0 + float(mlp.row_losses(p, y).sum()),
                    c0 + int(mlp.row_correct(p, y).sum()),
                )
        if acc:
            keys = sorted(acc)
            yield pa.RecordBatch.from_pydict({
                "run": pa.array(keys, pa.int64()),
                "n": pa.array([acc[k][0] for k in keys], pa.int64()),
                "loss_sum": pa.array([acc[k][1] for k in keys], pa.float64()),
                "correct": pa.array([acc[k][2] for k in keys], pa.int64()),
            })

    return run


def evaluate_params(test: DataFrame, models: dict, layers: dict) -> dict:
    """Test loss and accuracy of each run's weights over rows tagged with
    ``run`` (``label`` and ``pixels`` or ``features``). Runs with no test rows
    get n = 0 and null metrics."""
    spark = test.sparkSession
    _check_broadcast(models)
    pb = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in models.items()})
    lb = spark.sparkContext.broadcast(layers)
    x_col = "features" if "features" in test.columns else "pixels"
    try:
        rows = (
            test.select("run", "label", x_col)
            .mapInArrow(_eval_partition(pb, lb), EVAL_PARTIAL)
            .groupBy("run")
            .agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"), F.sum("correct").alias("correct"))
            .collect()
        )
    finally:
        release((pb, lb))
    out = {k: (0, None, None) for k in models}
    for r in rows:
        n = int(r["n"])
        out[int(r["run"])] = (n, r["loss_sum"] / n if n else None, r["correct"] / n if n else None)
    return out


def train_round(sharded: DataFrame, models: dict, specs: list[RunSpec], round_no: int):
    """Shard results of one round: every shard trains one epoch from its run's
    global weights. Returns a lazy DataFrame of (run, shard, n, train_loss,
    train_accuracy, params) and the broadcasts to release once it is used."""
    spark = sharded.sparkSession
    _check_broadcast(models)
    sc = spark.sparkContext
    pb = sc.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in models.items()})
    lb = sc.broadcast({s.run: list(s.layers) for s in specs})
    sb = sc.broadcast({s.run: (s.lr, s.batch_size) for s in specs})
    order = portable_hash(F.col("seed"), "s", round_no, F.col("sample_id"))
    result = (
        sharded.withColumn("order_key", order)
        .sortWithinPartitions("task", "order_key", "sample_id")
        .drop("order_key", "seed")
        .mapInArrow(_train_partition(pb, lb, sb), SHARD_RESULT)
    )
    return result, (pb, lb, sb)


def release(broadcasts) -> None:
    """Free broadcasts everywhere, on the driver too; nothing may read them any more."""
    for b in broadcasts:
        b.destroy()


def average(shard_results: DataFrame) -> dict:
    """Plain element-wise mean of shard weights per run; one vector per run reaches
    the driver. Shards are summed in groups first, so that of P shards no task merges
    more than about twice the square root of P vectors."""
    rows = (
        shard_results.select("run", F.floor(F.sqrt("shard")).alias("part"), array_to_vector("params").alias("v"))
        .groupBy("run", "part")
        .agg(Summarizer.sum(F.col("v")).alias("v"), F.count(F.lit(1)).alias("n"))
        .groupBy("run")
        .agg(Summarizer.sum(F.col("v")).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    return {int(r["run"]): r["total"].toArray() / r["n"] for r in rows}


@dataclass
class FitResult:
    params: dict
    history: list  # rows of (run, round, loss, accuracy)
    info: dict


def fit(
    train: DataFrame,
    test: DataFrame,
    specs: list[RunSpec],
    rounds: int = 10,
    start_round: int = 1,
    initial: dict | None = None,
    on_round: Callable[[int, dict, dict], None] | None = None,
    report_start: bool = False,
    counts: dict | None = None,
    on_shards: Callable[[int, DataFrame], None] | None = None,
    placed: bool = False,
    keep: bool = True,
) -> FitResult:
    """Train every run for ``rounds`` rounds (from ``start_round``).

    ``train`` and ``test`` carry ``run``, ``label`` and ``pixels`` or
    ``features``; ``train`` also a dense ``sample_id`` per run. Without a
    ``test`` table no evaluation runs and metrics are null. ``initial`` maps
    runs to starting weights (default: each spec's ``init`` or the seeded
    initialisation). ``on_round(r, weights, metrics)`` is called as soon as a
    round is evaluated, while the next one trains, for example to record progress.
    ``on_shards(r, results)`` sees each round's shard results, with their weights,
    before the next round starts. ``placed`` says that each shard's rows lie in one
    partition of ``train`` already, so that they need not be shuffled. Without ``keep``
    the samples are not held between rounds, and every round computes them anew.
    """
    models = {}
    for s in specs:
        if initial and s.run in initial:
            models[s.run] = np.asarray(initial[s.run], dtype=np.float64)
        elif s.init is not None:
            models[s.run] = np.asarray(s.init, dtype=np.float64)
        else:
            models[s.run] = mlp.init_params(s.layers, s.seed)
        if models[s.run].size != mlp.num_params(s.layers):
            raise TrainingError(f"run {s.run}: weights do not match layers {s.layers}")
    layers = {s.run: list(s.layers) for s in specs}
    sharded, info = shard_samples(train, specs, counts, placed)
    hold = lambda rows: rows.persist(StorageLevel.MEMORY_AND_DISK) if keep else rows
    sharded = hold(sharded)
    test_rows = None
    if test is not None:
        test_rows = hold(test.select("run", "label", "features" if "features" in test.columns else "pixels"))
    history = []

    def evaluate(r, weights):
        metrics = metrics_of(weights)
        for run, (n, loss, acc) in metrics.items():
            history.append((run, r, loss, acc))
        if on_round is not None:
            on_round(r, weights, metrics)

    def metrics_of(weights):
        if test_rows is None:
            return {run: (0, None, None) for run in weights}
        return evaluate_params(test_rows, weights, layers)

    try:
        if report_start and test_rows is not None:
            for run, (n, loss, acc) in metrics_of(models).items():
                history.append((run, start_round - 1, loss, acc))
        # The test evaluation of round r's weights runs in a second driver
        # thread while round r + 1 trains from the same weights, so the two
        # jobs share the cluster instead of running one after the other.
        with ThreadPoolExecutor(max_workers=1) as pool:
            evaluation = None
            for r in range(start_round, rounds + 1):
                results, broadcasts = train_round(sharded, models, specs, r)
                if on_shards is not None:
                    results = results.persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    averaged = {**models, **average(results)}
                    if on_shards is not None:
                        on_shards(r, results)
                        results.unpersist()
                finally:
                    release(broadcasts)
                models = averaged
                if evaluation is not None:
                    evaluation.result()
                evaluation = pool.submit(evaluate, r, models)
            if evaluation is not None:
                evaluation.result()
    finally:
        for rows in (sharded, test_rows) if keep else ():
            if rows is not None:
                rows.unpersist()
    return FitResult(params=models, history=history, info=info)


HISTORY_SCHEMA = "run long, round int, loss double, accuracy double"
MODEL_SCHEMA = "run long, layers array<int>, params array<double>"


def write_outputs(spark: SparkSession, result: FitResult, specs: list[RunSpec], out_dir: str) -> tuple[str, str]:
    """Store the round history and the final models (one row of layers and
    params per run) as Parquet tables under ``out_dir``."""
    history_path = f"{out_dir}/history"
    model_path = f"{out_dir}/model"
    spark.createDataFrame(
        [(int(a), int(b), c, d) for a, b, c, d in result.history], HISTORY_SCHEMA
    ).coalesce(1).write.parquet(history_path)
    spark.createDataFrame(
        [(s.run, list(s.layers), [float(v) for v in result.params[s.run]]) for s in specs], MODEL_SCHEMA
    ).write.parquet(model_path)
    with open_text(f"{out_dir}/settings.json", "w") as fh:
        fh.write(json.dumps([
            {"run": s.run, "layers": s.layers, "shards": s.shards, "seed": s.seed, "lr": s.lr,
             "batch_size": s.batch_size, "remainder": s.remainder, **s.meta}
            for s in specs
        ]))
    return history_path, model_path


def open_text(uri: str, mode: str):
    from inkshard.session import filesystem

    fs, path = filesystem(uri)
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    if mode == "w":
        import io

        return io.TextIOWrapper(fs.open_output_stream(path), encoding="utf-8")
    import io

    return io.TextIOWrapper(fs.open_input_stream(path), encoding="utf-8")
