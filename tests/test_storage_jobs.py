"""IDX files in storage: the sink, training from files, and merged landing folders."""

from __future__ import annotations

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from inkshard.sources import idx_files


def idx(*words: int, payload: bytes = b"") -> bytes:
    return struct.pack(f">{len(words)}I", *words) + payload


@pytest.fixture(scope="module")
def images(spark):
    rows = [(i, 2, 3, bytes((i + k) % 256 for k in range(6)), i % 10) for i in range(500)]
    return spark.createDataFrame(rows, "sample_id long, height int, width int, pixels binary, label int")


def test_written_parts_read_back(spark, images, tmp_path):
    idx_files.register(spark)
    folder = f"{tmp_path}/set"
    parts = images.repartitionByRange(3, "sample_id").sortWithinPartitions("sample_id")
    parts.write.format("idx").mode("append").option("records_per_file", 100).save(folder)
    names = sorted(os.listdir(folder))
    assert os.listdir(tmp_path) == ["set"] and len(names) >= 10 and names[0] == f"part-{0:015d}-images-idx3-ubyte"
    first = open(f"{folder}/{names[0]}", "rb").read()
    n = struct.unpack(">I", first[4:8])[0]
    assert first == idx(0x803, n, 2, 3, payload=b"".join(r.pixels for r in images.where(F.col("sample_id") < n).orderBy("sample_id").collect()))
    found = spark.read.format("idx").option("kind", "pairs").load(f"{folder}/*-images-idx3-ubyte")
    assert sorted(map(tuple, found.drop("path").collect())) == sorted(map(tuple, images.collect()))
    some = spark.read.format("idx").option("start", 95).option("end", 105).load(f"{folder}/*-images-idx3-ubyte")
    assert sorted(r.sample_id for r in some.collect()) == list(range(95, 105))
    with pytest.raises(Exception, match="already exists"):
        images.write.format("idx").mode("append").save(folder)


def test_failed_write_leaves_nothing(spark, images, tmp_path):
    idx_files.register(spark)
    broken = images.repartitionByRange(4, "sample_id").sortWithinPartitions("sample_id").withColumn(
        "label", F.when(F.col("sample_id") == 499, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("label")).cast("int"))
    twice = images.unionByName(images).coalesce(1)
    for rows in (broken, twice):
        with pytest.raises(Exception):
            rows.write.format("idx").mode("append").save(f"{tmp_path}/set")
        assert os.listdir(tmp_path) == []


def test_task_that_outlives_a_failed_write_leaves_nothing(tmp_path):
    writer = idx_files.IdxWriter({"path": f"{tmp_path}/set"}, ["sample_id", "label"])
    rows = pa.RecordBatch.from_pydict({"sample_id": pa.array([0, 1]), "label": pa.array([3, 4])})

    def late():
        yield rows
        writer.abort([])

    with pytest.raises(FileNotFoundError):
        writer.write(late())
    assert os.listdir(tmp_path) == []


def test_failure_before_the_writing_stage_leaves_nothing(spark, images, tmp_path):
    idx_files.register(spark)
    broken = images.withColumn("label", F.when(F.col("sample_id") == 499, F.raise_error(F.lit("made-up failure")))
                               .otherwise(F.col("label")).cast("int")).repartition(4, "label").sortWithinPartitions("sample_id")
    with pytest.raises(Exception, match="made-up failure"):
        broken.write.format("idx").mode("append").save(f"{tmp_path}/set")
    assert os.listdir(tmp_path) == []
