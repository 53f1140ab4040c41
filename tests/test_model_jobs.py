"""Cross-validation and retraining against separate trainings. The captures are small
images made up for the tests; a bright row stands for the digit."""

from __future__ import annotations

import hashlib
import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkshard.functions import mlp
from inkshard.plans import model_jobs, training

START = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rnd, images, labels = random.Random(1), [], []
    for i in range(240):
        dataset, label = ("forms", "forms", "meters")[i % 3], rnd.randint(0, 9)
        pixels = bytes(rnd.randint(0, 60) + 180 * (k // 5 == label) for k in range(50))
        at, split = START + timedelta(seconds=i), " Test" if i % 4 == 3 else "train"
        images.append((i, dataset, split, i, 10, 5, pixels, rnd.choice([None, *range(12)]), at, at))
        labels.append((i, dataset, split.strip().lower(), i, label, at))
    images += [(1000 + i, "tiny", "train", i, 10, 5, bytes(50), 1, START, START) for i in range(3)]
    labels += [(1000 + i, "tiny", "train", i, 1, START) for i in range(3)]
    folder = str(tmp_path_factory.mktemp("captures"))
    spark.createDataFrame(images, "image_id long, dataset string, split string, position long, height int, width int, pixels binary, "
                          "writer_id long, captured_at timestamp, ingested_at timestamp").write.parquet(f"{folder}/digit_images.parquet")
    spark.createDataFrame(labels, "label_id long, dataset string, split string, position long, label int, labelled_at timestamp").write.parquet(
        f"{folder}/digit_labels.parquet")
    models = [(5, "untrained", [50, 10], START, None, [0.0] * 510), (6, "other size", [4, 10], START, None, [0.0] * 50)]
    spark.createDataFrame(models, "model_id long, name string, layers array<int>, created_at timestamp, note string, params array<double>").write.parquet(
        f"{folder}/model_params.parquet")
    return folder


def test_folds_equal_separate_trainings(spark, root):
    found = {r.fold: r for r in model_jobs.cross_validate_by_writer(spark, root, "forms", rounds=2).collect()}
    images, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("digit_images", "digit_labels"))
    rows = images.join(labels.select("label_id", "label"), F.col("image_id") == F.col("label_id")).where(
        "dataset = 'forms' and split = 'train' and writer_id is not null").orderBy("position").collect()
    fold = lambda r: int(hashlib.md5(f"42:v:{r.writer_id}".encode()).hexdigest()[:8], 16) % 5
    assert sorted(found) == list(range(5)) and sum(r.test_rows for r in found.values()) == len(rows)
    for f, r in found.items():
        own, others = [x for x in rows if fold(x) == f], [x for x in rows if fold(x) != f]
        assert (r.writers, r.test_rows, r.train_rows) == (len({x.writer_id for x in own}), len(own), len(others))
        if f == 0 or not own:
            table = lambda rs: spark.createDataFrame([(0, i, x.label, x.pixels) for i, x in enumerate(rs)], "run long, sample_id long, label int, pixels binary")
            alone = training.fit(table(others), table(own), [training.RunSpec(run=0, layers=[50, 50, 10])], rounds=2).history[-1] if own else (0, 2, None, None)
            assert (r.loss, r.accuracy) == ((pytest.approx(alone[2]), pytest.approx(alone[3])) if own else (None, None))


def test_labels_that_look_wrong(spark, tmp_path):
    """Clear images made up for the test, of which every eleventh has a wrong label."""
    rnd, images, labels = random.Random(5), [], []
    for i in range(330):
        digit, split = rnd.randint(0, 9), "test" if i % 5 == 4 else "train"
        pixels = bytes(rnd.randint(0, 40) + 200 * (k // 3 == digit) for k in range(30))
        images.append((i, "forms", split, 7 * i, 10, 3, pixels, 1, START, START))
        labels.append((i, "forms", split, 7 * i, (digit + (i % 11 == 0)) % 10, START))
    spark.createDataFrame(images, "image_id long, dataset string, split string, position long, height int, width int, pixels binary, "
                          "writer_id long, captured_at timestamp, ingested_at timestamp").write.parquet(f"{tmp_path}/digit_images.parquet")
    spark.createDataFrame(labels, "label_id long, dataset string, split string, position long, label int, labelled_at timestamp").write.parquet(
        f"{tmp_path}/digit_labels.parquet")
    settings = dict(rounds=8, lr=0.05, shards=2)
    found = {r.labels: r for r in model_jobs.train_on_cleaned_labels(spark, str(tmp_path), "forms", out_dir=f"{tmp_path}/out", **settings).collect()}
    suspects = {r.image_id: r for r in spark.read.parquet(f"{tmp_path}/out/suspects").collect()}
    wrong = {r[0] for r in labels if r[2] == "train" and r[0] % 11 == 0}
    assert len(wrong & set(suspects)) > 0.8 * len(wrong) and len(set(suspects) - wrong) < 10
    assert all(suspects[i].digit == (suspects[i].label - 1) % 10 and suspects[i].position == 7 * i for i in wrong & set(suspects))

    table = lambda rs: spark.createDataFrame([(0, i, r[0][4], r[1][6]) for i, r in enumerate(rs)], "run long, sample_id long, label int, pixels binary")
    rows = list(zip(labels, images))
    train, test = ([r for r in rows if r[0][2] == s] for s in ("train", "test"))
    fold = lambda r: int(hashlib.md5(f"42:v:{r[0][3]}".encode()).hexdigest()[:8], 16) % 5
    spec = training.RunSpec(run=0, layers=[30, 50, 10], shards=2, lr=0.05)
    model = training.fit(table([r for r in train if fold(r) != 3]), None, [spec], rounds=8).params[0]
    own = [r for r in train if fold(r) == 3]
    read = mlp.forward(np.array([list(r[1][6]) for r in own]) / 255, mlp.unpack(model, spec.layers))[-1]
    expected = {r[0][0] for r, p in zip(own, read) if p.max() > 0.5 and p.argmax() != r[0][4]}
    assert expected == {r[0][0] for r in own} & set(suspects)
    for name, rows in (("all", train), ("cleaned", [r for r in train if r[0][0] not in suspects])):
        alone = training.fit(table(rows), table(test), [spec], rounds=8).history[-1]
        assert (found[name].train_rows, found[name].loss, found[name].accuracy) == (len(rows), pytest.approx(alone[2]), pytest.approx(alone[3]))


def test_few_captures_give_no_models(spark, root):
    for dataset, n in (("tiny", 3), ("absent", 0)):
        found = model_jobs.train_on_cleaned_labels(spark, root, dataset, rounds=1).collect()
        assert [tuple(r) for r in found] == [("all", n, None, None), ("cleaned", n, None, None)]
