"""The SQL table function against the image and label readers, and on odd bytes."""

from __future__ import annotations

import struct

from conftest import rows_of
from inkshard.session import read_table
from inkshard.sources import idx, idx_function


def test_function_equals_readers(spark, sf001):
    idx_function.register(spark)
    files = read_table(spark, sf001, "idx_files")
    idx.current_versions(files).where("length = octet_length(content)").createOrReplaceTempView("landed")
    found = spark.sql("SELECT path, r.* FROM landed, LATERAL idx_records(content) r WHERE path RLIKE '-idx[13]-ubyte(-[0-9]+)?$'")
    images = idx.read_images(files).select("path", "sample_id", "height", "width", "pixels")
    assert rows_of(found.where("height is not null").collect()) == rows_of(images.collect())
    labels = {(r.path, r.sample_id): r.label for r in idx.read_labels(files).collect()}
    assert {(r.path, r.sample_id): r.record[0] for r in found.where("height is null").collect()} == labels


def test_incomplete_files_give_no_rows(spark):
    idx_function.register(spark)
    # Bytes made up for the test: null, empty, cut off, and one that is whole.
    odd = [None, b"", b"\0\0", struct.pack(">2I", 0x801, 3) + b"\1\2", struct.pack(">3I", 0x803, 1, 2), struct.pack(">2I", 0x801, 2) + b"\1\2"]
    spark.createDataFrame([(i, b) for i, b in enumerate(odd)], "id long, content binary").createOrReplaceTempView("odd_files")
    found = spark.sql("SELECT id, r.* FROM odd_files, LATERAL idx_records(content) r").collect()
    assert sorted((r.id, r.sample_id, bytes(r.record)) for r in found) == [(5, 0, b"\1"), (5, 1, b"\2")]
