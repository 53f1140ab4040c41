"""General sample-table operators: laws, edge cases and an exact IDX round trip."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pytest

from inkshard.functions import mlp
from inkshard.operators import frames
from inkshard.sources import idx_files, idx_writer


def samples(spark, n=10, h=2, w=3):
    # Made-up images: byte patterns generated here, labels cycling 0-9.
    rows = [(i, h, w, bytes((i * 11 + k) % 256 for k in range(h * w)), i % 10) for i in range(n)]
    return spark.createDataFrame(rows, "sample_id long, height int, width int, pixels binary, label int")


def test_replicate_law(spark):
    out = frames.replicate(samples(spark, 3), 2).orderBy("sample_id").collect()
    assert [(r["sample_id"], r["label"], r["copy"]) for r in out] == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (3, 0, 1), (4, 1, 1), (5, 2, 1)]
    assert frames.replicate(samples(spark, 3), 0).count() == 0
    with pytest.raises(ValueError):
        frames.replicate(samples(spark, 3), -1)


def test_shards_are_contiguous_and_equal(spark):
    got = {r["sample_id"]: r["shard"] for r in frames.assign_shards(samples(spark, 10), 4).collect()}
    assert got == {0: 0, 1: 0, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3}
    last = {r["sample_id"]: r["shard"] for r in frames.assign_shards(samples(spark, 10), 4, "last").collect()}
    assert last[8] == last[9] == 3
    with pytest.raises(ValueError):
        frames.assign_shards(samples(spark, 3), 4)


def test_ids_must_be_dense(spark):
    with pytest.raises(ValueError):
        frames.replicate(frames.slice_samples(samples(spark, 10), 2, 5), 2)


def test_features_reshape_flatten_round_trip(spark):
    df = frames.flatten_image(frames.reshape_image(frames.normalize_pixels(samples(spark, 4))))
    for r in df.collect():
        assert r["features"] == [b / 255.0 for b in r["pixels"]]
        assert len(r["image"]) == 2 and len(r["image"][0]) == 3


def test_one_hot_rejects_out_of_range_labels(spark):
    bad = spark.createDataFrame([(0, 10)], "sample_id long, label int")
    with pytest.raises(Exception, match="label out of range"):
        frames.one_hot(bad).collect()
    ok = frames.one_hot(spark.createDataFrame([(0, 9)], "sample_id long, label int")).first()
    assert ok["target"] == [0.0] * 9 + [1.0]


def test_evaluate_matches_numpy(spark):
    df = samples(spark, 20, 2, 2)
    layers = [4, 3, 10]
    model = {"layers": layers, "params": mlp.init_params(layers, 3)}
    got = frames.evaluate(df, model).first()
    rows = df.orderBy("sample_id").collect()
    x = np.array([np.frombuffer(r["pixels"], dtype=np.uint8) for r in rows]) / 255.0
    y = np.array([r["label"] for r in rows])
    p = mlp.forward(x, mlp.unpack(model["params"], layers))[-1]
    assert got["n"] == 20
    assert abs(got["loss"] - mlp.row_losses(p, y).mean()) < 1e-12
    assert got["accuracy"] == mlp.row_correct(p, y).mean()


def test_average_of_equal_models_is_that_model(spark):
    v = [0.5, -1.0, 2.0]
    df = spark.createDataFrame([(s, v) for s in range(4)], "shard int, params array<double>")
    assert frames.average_params(df).first()["params"] == v


def test_write_then_read_idx_is_exact(spark):
    idx_files.register(spark)
    df = samples(spark, 23)
    out = tempfile.mkdtemp(prefix="inkshard-w-")
    single = os.path.join(out, "train-images-idx3-ubyte")
    row = frames.write_idx(df, single, "images", single_file=True).first()
    data = open(single, "rb").read()
    assert row["length"] == len(data) == 16 + 23 * 6 and row["content_md5"] == hashlib.md5(data).hexdigest()
    back = spark.read.format("idx").option("path", single).option("records_per_partition", 5).load()
    got = {r["sample_id"]: bytes(r["pixels"]) for r in back.collect()}
    assert got == {r["sample_id"]: bytes(r["pixels"]) for r in df.collect()}
    labels = os.path.join(out, "train-labels-idx1-ubyte")
    frames.write_idx(df, labels, "labels", single_file=True)
    assert open(labels, "rb").read() == idx_writer.header("labels", 23) + bytes(i % 10 for i in range(23))
    parts = frames.write_idx(df, os.path.join(out, "parts"), "images", records_per_part=10).collect()
    assert sorted((r["first_id"], r["n"]) for r in parts) == [(0, 10), (10, 10), (20, 3)]
    payload = b"".join(open(os.path.join(out, "parts", f), "rb").read()[16:] for f in sorted(os.listdir(os.path.join(out, "parts"))))
    assert payload == data[16:]


def test_k_copies_in_k_shards_give_every_shard_the_original_rows(spark):
    df = samples(spark, 10)
    sharded = frames.assign_shards(frames.replicate(df, 4), 4).collect()
    original = sorted(bytes(r["pixels"]) for r in df.collect())
    for s in range(4):
        assert sorted(bytes(r["pixels"]) for r in sharded if r["shard"] == s) == original
