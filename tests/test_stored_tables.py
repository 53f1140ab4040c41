"""Jobs that store tables besides their result, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from inkshard.plans import capture_jobs, folder_jobs, training
from inkshard.plans.training import RunSpec
from test_training import bars

DAY = dt.datetime(2026, 3, 1)
IMAGES = ("image_id long, dataset string, split string, position long, height int, width int, pixels binary, "
          "writer_id long, captured_at timestamp, ingested_at timestamp")
LABELS = "label_id long, dataset string, split string, position long, label int, labelled_at timestamp"


def image(image_id, position, pixels, split="train", later=0):
    return (image_id, "d", split, position, 1, 2, pixels, None, DAY, DAY + dt.timedelta(hours=later))


ROWS = [image(1, 0, b"\x00\xff"), image(2, 1, b"\x33\x00", " Train"), image(3, 2, b"\x01"), image(4, 3, None),
        image(5, 4, b"\x00\x00", "other"), image(6, 0, b"\xff\xff", later=2), image(7, 5, b"\x09\x09")]


@pytest.fixture(scope="module")
def tables(spark):
    root = tempfile.mkdtemp(prefix="inkshard-tables-")
    spark.createDataFrame(ROWS, IMAGES).write.parquet(f"{root}/digit_images.parquet")
    labels = [(1, "d", "train", 0, 3, DAY), (2, "d", "train", 1, 9, DAY), (3, "d", "train", 5, 11, DAY), (4, "d", "train", 7, None, DAY)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{root}/digit_labels.parquet")
    models = [(1, "good", [1, 1], [0.5, 0.5]), (2, "short", [1, 1], [0.5]), (3, "odd", [1, 1], [0.5, float("nan")])]
    spark.createDataFrame(models, "model_id long, name string, layers array<int>, params array<double>").write.parquet(
        f"{root}/model_params.parquet")
    return root


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="inkshard-out-")


def test_labels_without_a_class_go_to_quarantine(spark, tables, out):
    found = capture_jobs.one_hot_labels(spark, tables, out_dir=out).collect()
    assert sorted((r.position, r.label, r.target.index(1.0)) for r in found) == [(0, 3, 3), (1, 9, 9)]
    assert {(r.position, r.value) for r in spark.read.parquet(f"{out}/quarantine").collect()} == {(5, 11), (7, None)}


def test_malformed_captures_keep_their_record(spark, tables, out):
    found = capture_jobs.malformed_captures(spark, tables, out_dir=out)
    assert {(r.image_id, r.reason) for r in found.collect()} == {(3, "wrong_length"), (4, "null_pixels"), (5, "bad_split")}
    kept = {r.image_id: r.record for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bytes(kept[3].pixels) == b"\x01" and kept[5].split == "other"


def test_prepared_samples_are_stored_by_split(spark, tables, out):
    found = capture_jobs.prepare_training_samples(spark, tables, out_dir=out).collect()
    assert sorted((r.sample_id, r.image_id, r.label, r.features) for r in found) == [(0, 6, 3, [1.0, 1.0]), (1, 2, 9, [0.2, 0.0])]
    assert spark.read.parquet(f"{out}/samples/dataset=d/split=train").count() == 2
    assert spark.read.parquet(f"{out}/quarantine/captures").count() == 3
    assert spark.read.parquet(f"{out}/quarantine/labels").count() == 2


def test_captures_merge_in_any_order(spark, out):
    batch = lambda rows: spark.createDataFrame(rows, IMAGES)
    tables = []
    for name, batches in (("a", [ROWS[:3], ROWS[3:], ROWS[:3]]), ("b", [ROWS[::-1]])):
        for rows in batches:
            merged = capture_jobs.merge_captures(spark, batch(rows), f"{out}/{name}")
        tables.append({(r.position, r.image_id) for r in merged.collect()})
    assert tables[0] == tables[1] == {(0, 6), (1, 2), (2, 3), (3, 4), (5, 7)}


def test_unusable_models_go_to_quarantine(spark, tables, out):
    found = capture_jobs.validate_model_params(spark, tables, out_dir=out).collect()
    assert {(r.model_id, r.status) for r in found} == {(1, "ok"), (2, "wrong_length"), (3, "non_finite")}
    assert {r.model_id for r in spark.read.parquet(f"{out}/quarantine").collect()} == {2, 3}


def test_a_folder_with_test_files_only_can_be_scored(spark, out):
    idx = lambda magic, *sizes: b"".join(v.to_bytes(4, "big") for v in (magic, *sizes))
    files = [("/f/t10k-images-idx3-ubyte", idx(0x803, 2, 1, 1) + b"\x00\xff"), ("/f/t10k-labels-idx1-ubyte", idx(0x801, 2) + b"\x00\x01")]
    spark.createDataFrame([(p, DAY, len(c), c) for p, c in files],
                          "path string, modified_at timestamp, length long, content binary").write.parquet(f"{out}/idx_files.parquet")
    # Two classes: the second wins where the pixel is set.
    spark.createDataFrame([(1, "m", [1, 2], [-4.0, 4.0, 2.0, -2.0], DAY)],
                          "model_id long, name string, layers array<int>, params array<double>, created_at timestamp").write.parquet(f"{out}/model_params.parquet")
    (row,) = folder_jobs.evaluate_model_on_folder(spark, out, folder="/f", model_id=1).collect()
    assert (row.n, row.accuracy) == (2, 1.0) and row.loss == pytest.approx(0.01814993, abs=1e-7)


def test_a_round_is_recorded_before_the_next_is_over(spark, monkeypatch):
    """A stop in round 3 must leave rounds 1 and 2 recorded."""
    recorded, average = [], training.average

    def stop_in_third(results):
        if len(recorded) >= 1 and stop_in_third.calls == 2:
            raise RuntimeError("stopped")
        stop_in_third.calls += 1
        return average(results)

    stop_in_third.calls = 0
    monkeypatch.setattr(training, "average", stop_in_third)
    with pytest.raises(RuntimeError, match="stopped"):
        training.fit(bars(spark, 0, 40), bars(spark, 40, 60), [RunSpec(run=0, layers=[784, 4, 10])], rounds=4,
                     on_round=lambda r, weights, metrics: recorded.append(r))
    assert recorded == [1, 2]
