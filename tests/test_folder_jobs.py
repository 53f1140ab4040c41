"""Folder jobs: restartable training and the prepared-sample cache."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from inkshard.functions import mlp
from inkshard.operators import datasets, models as model_ops
from inkshard.plans import folder_jobs
from inkshard.session import read_table


def test_resumed_training_equals_uninterrupted_run(spark, sf001):
    state = tempfile.mkdtemp(prefix="inkshard-resume-")
    first = folder_jobs.resume_training_after_stop(spark, sf001, rounds=5, state_dir=state, max_rounds_per_start=2)
    assert sorted(r["round"] for r in first.collect()) == [1, 2]
    # A half-written record of round 3 (no commit marker) must be redone.
    os.makedirs(os.path.join(state, "round=00003", "attempt=crashed"))
    open(os.path.join(state, "round=00003", "attempt=crashed", "part-0.parquet"), "wb").write(b"partial")
    second = folder_jobs.resume_training_after_stop(spark, sf001, rounds=5, state_dir=state, max_rounds_per_start=2)
    assert sorted(r["round"] for r in second.collect()) == [1, 2, 3, 4]
    final = folder_jobs.resume_training_after_stop(spark, sf001, rounds=5, state_dir=state)
    whole = folder_jobs.train_digit_classifier(spark, sf001, rounds=5)
    assert rows_of(final.collect()) == rows_of(whole.collect())


def test_prepared_samples_are_reused(spark, sf001):
    cache = tempfile.mkdtemp(prefix="inkshard-cache-")
    built = rows_of(folder_jobs.cache_prepared_samples(spark, sf001, cache_dir=cache).collect())
    (entry,) = [d for d in os.listdir(cache)]
    (attempt,) = os.listdir(os.path.join(cache, entry))
    marker = os.path.join(cache, entry, attempt, "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns
    reused = rows_of(folder_jobs.cache_prepared_samples(spark, sf001, cache_dir=cache).collect())
    assert reused == built and os.stat(marker).st_mtime_ns == stamp
    assert os.listdir(cache) == [entry] and os.listdir(os.path.join(cache, entry)) == [attempt]


def test_unusable_folder_is_refused(spark, sf001):
    from inkshard.operators.datasets import InvalidInput

    with pytest.raises(InvalidInput, match="t10k-images-idx3-ubyte"):
        folder_jobs.load_dataset(spark, sf001, folder="/landing/digits/kiosk/drop=000008").collect()


def test_shard_validation_leaves_training_as_it_is(spark, sf001):
    """With one shard, its own model is the averaged one; with more, each is scored."""
    plain = folder_jobs.train_digit_classifier(spark, sf001, shards=1, rounds=2).collect()
    one = folder_jobs.train_with_shard_validation(spark, sf001, shards=1, rounds=2).collect()
    assert rows_of((r["round"], r["val_loss"], r["val_accuracy"]) for r in one) == rows_of(plain)
    out = tempfile.mkdtemp(prefix="inkshard-validated-")
    several = folder_jobs.train_with_shard_validation(spark, sf001, rounds=2, out_dir=f"{out}/a").collect()
    assert sorted((r["round"], r["shard"]) for r in several) == [(r, s) for r in (1, 2) for s in range(4)]
    assert len({r["val_loss"] for r in several}) == 8
    history = spark.read.parquet(f"{out}/a/history").select("round", "loss", "accuracy").collect()
    assert rows_of(history) == rows_of(folder_jobs.train_digit_classifier(spark, sf001, rounds=2).collect())


def test_throughput_changes_no_result(spark, sf001):
    found = folder_jobs.training_throughput(spark, sf001, rounds=2, shard_counts=(1, 2)).collect()
    assert [(r.shards, r.cached, r["round"]) for r in found] == [(p, c, i) for p in (1, 2) for c in (False, True) for i in (1, 2)]
    folder = folder_jobs.pick_folder(read_table(spark, sf001, "idx_files"), 2)
    for shards in (1, 2):
        alone = {r["round"]: (pytest.approx(r.loss), r.accuracy) for r in folder_jobs.train_digit_classifier(
            spark, sf001, folder, shards=shards, rounds=2).collect()}
        assert all((r.loss, r.accuracy) == alone[r["round"]] for r in found if r.shards == shards)
    assert all(r.seconds > 0 and r.rows_per_second == r.rows / r.seconds for r in found)


def test_one_round_of_every_shard_matches_numpy(spark, sf001):
    files, models = read_table(spark, sf001, "idx_files"), read_table(spark, sf001, "model_params")
    folder = folder_jobs.pick_folder(files, 3)
    records = datasets.folder_records(files, folder, splits=("train",)).orderBy("sample_id").collect()
    layers = [records[0].height * records[0].width, *folder_jobs.HIDDEN]
    start = np.array(models.where(F.col("model_id") == model_ops.pick_model(models, layers[0], folder_jobs.HIDDEN)).first().params)
    found = {r.shard: r for r in folder_jobs.train_shard_round(spark, sf001, folder, shards=3, round_no=2).collect()}
    size = len(records) // 3
    assert sorted(found) == [0, 1, 2] and {r.n for r in found.values()} == {size}
    for shard, r in found.items():
        order = sorted(range(shard * size, shard * size + size), key=lambda i: (hashlib.md5(f"42:s:2:{i}".encode()).hexdigest()[:8], i))
        x = np.array([list(records[i].pixels) for i in order]) / 255
        y, weights = np.array([records[i].label for i in order]), start.copy()
        first, second = np.zeros(len(start)), np.zeros(len(start))
        loss = right = 0
        for step, at in enumerate(range(0, size, 32), 1):
            layout = mlp.unpack(weights, layers)
            states = mlp.forward(x[at:at + 32], layout)
            loss += mlp.row_losses(states[-1], y[at:at + 32]).sum()
            right += mlp.row_correct(states[-1], y[at:at + 32]).sum()
            slope = mlp.gradients(states, layout, y[at:at + 32], 10)
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            weights -= 0.001 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step) * first / (np.sqrt(second) + 1e-7)
        np.testing.assert_allclose(r.params, weights, atol=1e-9)
        assert (r.train_loss, r.train_accuracy) == (pytest.approx(loss / size), pytest.approx(right / size))
