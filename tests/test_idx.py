"""IDX files from literal bytes: headers, validation, decoding, ranges, the
enlarger and the part-file writer. Paths and files are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from inkshard.operators import datasets, files as file_ops
from inkshard.plans import export_jobs, idx_jobs
from inkshard.sources import idx, idx_writer

IMAGES = bytes.fromhex("00000803 00000003 00000002 00000002 00017f80 fffe0000 0a141e28".replace(" ", ""))
LABELS = bytes.fromhex("00000801 00000003 07 00 09".replace(" ", ""))
FOLDER = "/landing/test/drop=000001"
T0 = dt.datetime(2026, 1, 1)


def listing(spark, entries):
    rows = [(p, T0 + dt.timedelta(minutes=i), len(c) if c is not None else 16, c) for i, (p, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary")


def good_folder(spark, extra=()):
    return listing(spark, [
        (f"{FOLDER}/train-images-idx3-ubyte", IMAGES), (f"{FOLDER}/train-labels-idx1-ubyte", LABELS),
        (f"{FOLDER}/t10k-images-idx3-ubyte", IMAGES), (f"{FOLDER}/t10k-labels-idx1-ubyte", LABELS),
        *extra,
    ])


def test_headers_and_statuses(spark):
    files = listing(spark, [
        ("/a/x/train-images-idx3-ubyte", IMAGES),
        ("/a/x/train-labels-idx1-ubyte", LABELS),
        ("/a/y/train-images-idx3-ubyte", IMAGES[:10]),
        ("/a/y/train-labels-idx1-ubyte", bytes.fromhex("01080000") + LABELS[4:]),
        ("/a/z/train-images-idx3-ubyte", IMAGES[:-1]),
        ("/a/z/README.txt", b"hello"),
        ("/a/z/t10k-images-idx3-ubyte", None),
    ])
    got = {r["path"]: r for r in file_ops.idx_headers(files).collect()}
    assert got["/a/x/train-images-idx3-ubyte"]["status"] == "ok"
    assert (got["/a/x/train-images-idx3-ubyte"]["n"], got["/a/x/train-images-idx3-ubyte"]["height"]) == (3, 2)
    assert got["/a/x/train-labels-idx1-ubyte"]["height"] is None
    assert got["/a/y/train-images-idx3-ubyte"]["status"] == "short_header"
    assert got["/a/y/train-images-idx3-ubyte"]["n"] == 3 and got["/a/y/train-images-idx3-ubyte"]["height"] is None
    assert got["/a/y/train-labels-idx1-ubyte"]["status"] == "bad_magic"
    assert got["/a/z/train-images-idx3-ubyte"]["status"] == "bad_length"
    assert got["/a/z/README.txt"]["status"] == "not_idx"
    assert got["/a/z/t10k-images-idx3-ubyte"]["status"] == "unreadable"


def test_relanded_file_uses_latest_version(spark):
    newer = bytes.fromhex("00000801 00000003 01 02 03".replace(" ", ""))
    files = good_folder(spark, [(f"{FOLDER}/train-labels-idx1-ubyte", newer)])
    labels = idx.read_labels(files).where(F.col("path").endswith("train-labels-idx1-ubyte")).orderBy("sample_id")
    assert [r["label"] for r in labels.collect()] == [1, 2, 3]
    cat = {r["path"]: r for r in file_ops.current_idx_catalogue(files).collect()}
    assert cat[f"{FOLDER}/train-labels-idx1-ubyte"]["versions"] == 2


def test_decode_images_and_ranges(spark):
    files = good_folder(spark)
    rows = idx.read_images(files.where(F.col("path").contains("train"))).orderBy("sample_id").collect()
    assert [list(r["pixels"]) for r in rows] == [[0, 1, 127, 128], [255, 254, 0, 0], [10, 20, 30, 40]]
    part = idx.read_images(files.where(F.col("path").contains("train")), 1, 3).orderBy("sample_id").collect()
    assert [r["sample_id"] for r in part] == [1, 2]
    assert idx.read_images(files.where(F.col("path").contains("train")), 5, 9).count() == 0


def test_load_dataset_prepares_samples(spark):
    rows = datasets.load_dataset(good_folder(spark), FOLDER).where("split = 'train'").orderBy("sample_id").collect()
    assert rows[2]["label"] == 9 and rows[2]["target"] == [0.0] * 9 + [1.0]
    assert rows[1]["features"][0] == 1.0 and rows[0]["features"][:2] == [0.0, 1 / 255]


@pytest.mark.parametrize("bad, reason", [
    (bytes.fromhex("00000801 00000003 07 00 0a".replace(" ", "")), "label_out_of_range"),
    (bytes.fromhex("00000801 00000002 07 00".replace(" ", "")), "count_mismatch"),
])
def test_validation_reasons(spark, bad, reason):
    files = good_folder(spark, [(f"{FOLDER}/train-labels-idx1-ubyte", bad)])
    got = file_ops.validate_idx_files(files).collect()
    assert [(r["split"], r["reason"]) for r in got] == [("train", reason)]
    with pytest.raises(datasets.InvalidInput):
        datasets.check_folder(files, FOLDER)


def test_missing_test_split_is_reported(spark):
    files = listing(spark, [(f"{FOLDER}/train-images-idx3-ubyte", IMAGES), (f"{FOLDER}/train-labels-idx1-ubyte", LABELS)])
    got = file_ops.validate_idx_files(files).collect()
    assert [(r["split"], r["reason"], r["file_name"]) for r in got] == [
        ("test", "missing", "t10k-images-idx3-ubyte")]


def test_names_with_many_digits(spark):
    """A made-up file name whose number of copies fits no integer type."""
    for digits in ("9" * 20, "9" * 50):
        extra = [(f"{FOLDER}/{name}-{digits}", data) for name, data in (("train-images-idx3-ubyte", IMAGES), ("train-labels-idx1-ubyte", LABELS))]
        assert file_ops.validate_idx_files(good_folder(spark, extra)).count() == 0
        assert file_ops.idx_folder_inventory(good_folder(spark, extra)).first()["copies"] == 1


def test_folder_without_idx_files_is_not_ready(spark):
    files = listing(spark, [("/landing/notes/README.txt", b"made up for the test")])
    assert not file_ops.idx_folder_inventory(files).first()["ready"]


def _root_with(spark, files):
    root = tempfile.mkdtemp(prefix="inkshard-idx-")
    files.write.parquet(os.path.join(root, "idx_files.parquet"))
    return root


@pytest.mark.parametrize("copies, n, sizes", [(2, 6, (40, 14)), (1, 3, (28, 11)), (0, 0, (16, 8))])
def test_enlarge(spark, copies, n, sizes):
    root = _root_with(spark, good_folder(spark))
    out = tempfile.mkdtemp(prefix="inkshard-out-")
    rows = {r["path"].rsplit("/", 1)[1]: r for r in
            export_jobs.enlarge_idx_dataset(spark, root, FOLDER, copies, out_root=out).collect()}
    img = rows[f"train-images-idx3-ubyte-{copies}"]
    lab = rows[f"train-labels-idx1-ubyte-{copies}"]
    assert (img["n"], lab["n"]) == (n, n) and (img["length"], lab["length"]) == sizes
    data = open(f"{out}{FOLDER}/train-labels-idx1-ubyte-{copies}", "rb").read()
    assert hashlib.md5(data).hexdigest() == lab["content_md5"]
    assert list(data[8:]) == [7, 0, 9] * copies
    if copies == 1:
        assert open(f"{out}{FOLDER}/train-images-idx3-ubyte-1", "rb").read() == IMAGES


def test_enlarge_refuses_negative_copies(spark):
    with pytest.raises(ValueError):
        export_jobs.enlarge_idx_dataset(spark, "/nonexistent", FOLDER, -1)


def test_parts_concatenate_to_single_file(spark):
    recs = spark.createDataFrame(
        [("g", i, 2, 2, bytes([i, i, i, i]), i % 10) for i in range(23)],
        "group string, sample_id long, height int, width int, pixels binary, label int",
    )
    out = tempfile.mkdtemp(prefix="inkshard-parts-")
    parts, staging = idx_writer.write_parts(recs.drop("label"), out, complete=True, per_part=5)
    got = sorted((r["first_id"], r["n"], r["file"]) for r in parts.collect())
    assert [(f, n) for f, n, _ in got] == [(0, 5), (5, 5), (10, 5), (15, 5), (20, 3)]
    payload = b"".join(open(f, "rb").read()[16:] for _, _, f in got)
    assert payload == b"".join(bytes([i] * 4) for i in range(23))
    for _, n, f in got:
        head = open(f, "rb").read()[:16]
        assert head == idx_writer.header("images", n, 2, 2)


def test_read_range_rejects_reversed_bounds(spark):
    with pytest.raises(ValueError):
        idx_jobs.read_idx_image_range(spark, "/nonexistent", "/x", 3, 1)


def test_file_source_reads_ranges_in_parallel(spark):
    from inkshard.sources import idx_files

    idx_files.register(spark)
    folder = tempfile.mkdtemp(prefix="inkshard-files-")
    n = 50
    images = idx_writer.header("images", n, 2, 3) + bytes((i * 7 + k) % 256 for i in range(n) for k in range(6))
    labels = idx_writer.header("labels", n) + bytes(i % 10 for i in range(n))
    open(os.path.join(folder, "train-images-idx3-ubyte"), "wb").write(images)
    open(os.path.join(folder, "train-labels-idx1-ubyte"), "wb").write(labels)
    df = (spark.read.format("idx").option("path", os.path.join(folder, "train-images-idx3-ubyte"))
          .option("records_per_partition", 7).load())
    assert df.rdd.getNumPartitions() == 8
    rows = df.orderBy("sample_id").collect()
    assert [r["sample_id"] for r in rows] == list(range(n))
    assert all(bytes(r["pixels"]) == images[16 + 6 * r["sample_id"]:22 + 6 * r["sample_id"]] for r in rows)
    part = (spark.read.format("idx").option("path", os.path.join(folder, "train-images-idx3-ubyte"))
            .option("start", 10).option("end", 13).load().collect())
    assert sorted(r["sample_id"] for r in part) == [10, 11, 12]
    labs = spark.read.format("idx").option("kind", "labels").option("path", os.path.join(folder, "*-idx1-ubyte")).load()
    assert sorted((r["sample_id"], r["label"]) for r in labs.collect()) == [(i, i % 10) for i in range(n)]
    heads = spark.read.format("idx").option("mode", "headers").option("path", os.path.join(folder, "*ubyte")).load()
    assert sorted((r["magic"], r["n"], r["height"]) for r in heads.collect()) == [(2049, n, None), (2051, n, 2)]


def test_file_source_names_a_bad_file(spark):
    from inkshard.sources import idx_files

    idx_files.register(spark)
    folder = tempfile.mkdtemp(prefix="inkshard-files-")
    path = os.path.join(folder, "broken-idx3-ubyte")
    open(path, "wb").write(idx_writer.header("images", 5, 2, 2) + b"\x00" * 3)
    with pytest.raises(Exception, match="broken-idx3-ubyte"):
        spark.read.format("idx").option("path", path).load().collect()


def test_export_mixes_image_sizes_in_one_partition(spark, sf001):
    """Images of 8x8 and 28x28 can share a task; the files must not depend on it."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    for partitions in ("1", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            rows = export_jobs.export_captures_to_idx(spark, sf001).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
        found.append(sorted((r["dataset"], r["split"], r["kind"], r["content_md5"]) for r in rows))
    assert found[0] and found[0] == found[1]


def test_contents_stay_where_they_are_read(spark, tmp_path):
    """A file that landed twice, the later time twice in the listing, and labels in range
    and out of range; all made up for the test."""
    pixels = lambda *values: struct.pack(">4I", 0x803, len(values), 1, 1) + bytes(values)
    digits = lambda *values: struct.pack(">2I", 0x801, len(values)) + bytes(values)
    early, late = T0, T0 + dt.timedelta(days=1)
    rows = [("/a/train-images-idx3-ubyte", early, pixels(1, 2)), ("/a/train-images-idx3-ubyte", late, pixels(3, 4, 5)),
            ("/a/train-images-idx3-ubyte", late, pixels(3, 4, 5)), ("/a/train-labels-idx1-ubyte", early, digits(9, 0, 9)),
            ("/b/train-labels-idx1-ubyte", early, digits(0, 10)), ("/c/train-images-idx3-ubyte", late, None)]
    local = spark.createDataFrame([(p, t, len(c or b""), c) for p, t, c in rows], "path string, modified_at timestamp, length long, content binary")
    local.repartition(3).write.parquet(f"{tmp_path}/files")
    for files in (spark.read.parquet(f"{tmp_path}/files"), local):
        found = idx.read_images(files).orderBy("sample_id").collect()
        assert [(r.path, r.sample_id, r.pixels[0]) for r in found] == [("/a/train-images-idx3-ubyte", i, 3 + i) for i in range(3)]
        bad = {r.path: r.bad_label for r in idx.idx_headers(files, check_labels=True).where("kind = 'labels'").collect()}
        assert bad == {"/a/train-labels-idx1-ubyte": False, "/b/train-labels-idx1-ubyte": True}
    stored = spark.read.parquet(f"{tmp_path}/files")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan(idx.current_files(stored)).splitlines() if "Exchange hashpartitioning" in line or "Aggregate" in line]
    assert exchanges and not any("content" in line for line in exchanges)
    assert not any(word in plan(idx.idx_headers(stored)) for word in ("Python", "Arrow"))
