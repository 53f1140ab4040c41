"""Sample jobs on a handful of captures whose results are worked out by hand. Images and
labels are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from inkshard.plans import capture_jobs

T0 = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    later = T0 + timedelta(days=1)
    images = [  # id, dataset, split, position, height, width, pixels, ingested
        (10, "a", "train", 4, 1, 2, bytes([0, 255]), T0),
        (11, "a", " Train", 9, 1, 2, bytes([51, 102]), T0),
        (12, "a", "train", 9, 1, 2, bytes([51, 153]), later),  # captured again
        (13, "a", "TRAIN", 2, 2, 1, bytes([255, 0]), T0),
        (14, "a", "train", 7, 1, 2, bytes([1]), T0),  # cut off
        (15, "a", "train", 5, 1, 2, bytes([9, 9]), T0),  # without a label
        (16, "a", "train", 30, 1, 2, bytes([0, 0]), T0),
        (17, "a", "test", 0, 1, 2, bytes([204, 0]), T0),
        (18, "b", "train", 0, None, 2, bytes([1, 1]), T0)]
    labels = [(1, "a", "train", 4, 3, T0), (2, "a", "train", 9, 1, T0), (3, "a", "train ", 9, 8, later), (3, "a", "train ", 9, 8, later),
              (4, "a", "train", 2, 0, T0), (5, "a", "train", 7, 5, T0), (6, "a", "train", 5, None, T0), (7, "a", "train", 30, 9, T0),
              (8, "a", "test", 0, 10, T0), (9, "a", "train", 99, 1, T0)]
    folder = str(tmp_path_factory.mktemp("captures"))
    spark.createDataFrame([(*r[:7], 1, r[7], r[7]) for r in images], "image_id long, dataset string, split string, position long, height int, "
                          "width int, pixels binary, writer_id long, captured_at timestamp, ingested_at timestamp").write.parquet(f"{folder}/digit_images.parquet")
    spark.createDataFrame(labels, "label_id long, dataset string, split string, position long, label int, labelled_at timestamp").write.parquet(
        f"{folder}/digit_labels.parquet")
    return folder


# The trainable samples in order: positions 2, 4, 9 and 30.
SAMPLES = [(0, 2, 13, 0, bytes([255, 0])), (1, 4, 10, 3, bytes([0, 255])), (2, 9, 12, 8, bytes([51, 153])), (3, 30, 16, 9, bytes([0, 0]))]


def rows(df):
    return sorted(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())


def test_slices(spark, root):
    assert rows(capture_jobs.slice_samples(spark, root, "a")) == SAMPLES
    assert rows(capture_jobs.slice_samples(spark, root, "a", start=1, end=3)) == SAMPLES[1:3]
    assert rows(capture_jobs.slice_samples(spark, root, "a", start=4, end=9)) == []
    with pytest.raises(ValueError):
        capture_jobs.slice_samples(spark, root, "a", start=2, end=1)


def test_features_matrices_and_back(spark, root):
    features = {("train", 2): [1.0, 0.0], ("train", 4): [0.0, 1.0], ("train", 5): [9 / 255, 9 / 255], ("train", 9): [0.2, 0.6],
                ("train", 30): [0.0, 0.0], ("test", 0): [0.8, 0.0]}
    flat = capture_jobs.normalize_pixels(spark, root).collect()
    assert {(r.split, r.position): r.features for r in flat} == features
    assert {r.image_id for r in flat} == {10, 12, 13, 15, 16, 17}
    tall = lambda at, x: [[v] for v in x] if at == ("train", 2) else [x]
    assert {(r.split, r.position): r.image for r in capture_jobs.reshape_image(spark, root).collect()} == {
        at: tall(at, x) for at, x in features.items()}
    assert {(r.split, r.position): r.features for r in capture_jobs.flatten_image(spark, root).collect()} == features


def test_copies(spark, root):
    expected = [(4 * copy + i, i, copy, position, label, pixels) for copy in (0, 1) for i, position, _, label, pixels in SAMPLES]
    assert rows(capture_jobs.replicate_samples(spark, root, "a", copies=2)) == expected
    assert rows(capture_jobs.replicate_samples(spark, root, "a", copies=0)) == []


def test_shards(spark, root):
    placed = lambda *shards: [(i, position, label, s) for (i, position, _, label, _), s in zip(SAMPLES, shards)]
    assert rows(capture_jobs.assign_shards(spark, root, "a", shards=2)) == placed(0, 0, 1, 1)
    assert rows(capture_jobs.assign_shards(spark, root, "a", shards=3)) == placed(0, 1, 2)
    assert rows(capture_jobs.assign_shards(spark, root, "a", shards=3, remainder="last")) == placed(0, 1, 2, 2)
    with pytest.raises(ValueError):
        capture_jobs.assign_shards(spark, root, "a", shards=5)


def test_counts_at_every_stage(spark, root):
    found = {(r.dataset, r.split): (r.raw_rows, r["keys"], r.clean, r.paired) for r in capture_jobs.count_samples(spark, root).collect()}
    assert found == {("a", "train"): (7, 6, 5, 4), ("a", "test"): (1, 1, 1, 0), ("b", "train"): (1, 1, 0, 0)}
