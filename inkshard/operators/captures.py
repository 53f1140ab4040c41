"""Captured digit images and their separately delivered labels.

Capture keys are (dataset, normalised split, position). Re-ingested rows and
relabels are resolved with ``max_by`` aggregates (partial aggregation on the
map side, one shuffle by key) rather than windows, and both sides are grouped
by the same key so their join reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkshard.functions.columns import normalized_split, one_hot
from inkshard.operators.datasets import scaled_features
from inkshard.operators.ranking import dense_index

KEY = ["dataset", "split", "position"]
CAPTURE_COLUMNS = ["image_id", "height", "width", "pixels", "writer_id", "captured_at", "ingested_at"]
SPLITS = ("train", "test")


def with_split(df: DataFrame) -> DataFrame:
    """Normalise ``split`` and keep only 'train' and 'test' rows."""
    return df.withColumn("split", normalized_split("split")).where(F.col("split").isin(*SPLITS))


def well_formed() -> Column:
    """A capture row whose size is known and positive and whose pixels hold
    exactly height*width bytes."""
    h, w, p = F.col("height"), F.col("width"), F.col("pixels")
    return F.coalesce(
        (h > 0) & (w > 0) & p.isNotNull() & (F.octet_length(p) == h * w), F.lit(False)
    )


def latest_per_key(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per capture key, the row with the latest ingested_at, ties to the larger
    image_id."""
    return df.groupBy(*KEY).agg(
        F.max_by(F.struct(*columns), F.struct("ingested_at", "image_id")).alias("v")
    ).select(*KEY, *[F.col(f"v.{c}").alias(c) for c in columns])


def clean_captures(images: DataFrame) -> DataFrame:
    """One row per capture key: the latest well-formed version."""
    return latest_per_key(with_split(images).where(well_formed()), CAPTURE_COLUMNS)


CAPTURE_TABLE = [*KEY, "image_id", "height", "width", "pixels", "writer_id", "captured_at", "ingested_at"]


def upsert_capture_table(images: DataFrame) -> DataFrame:
    """Keyed current-image table: per key the latest ingested version, content
    not validated."""
    return latest_per_key(with_split(images), CAPTURE_COLUMNS).select(*CAPTURE_TABLE)


def label_status(label: Column) -> Column:
    return (
        F.when(label.isNull(), F.lit("null_label"))
        .when((label >= 0) & (label <= 9), F.lit("ok"))
        .otherwise(F.lit("out_of_range"))
    )


def current_labels(labels: DataFrame) -> DataFrame:
    """One current labelling decision per key, with how many decisions and
    distinct labels the key received and a status."""
    agg = with_split(labels).groupBy(*KEY).agg(
        F.max_by(F.struct("label_id", "label", "labelled_at"), F.struct("labelled_at", "label_id")).alias("v"),
        F.count_distinct("label_id").alias("decisions"),
        F.count_distinct("label").alias("distinct_labels"),
        F.max("labelled_at").alias("last_labelled_at"),
    )
    return agg.select(
        *KEY,
        F.col("v.label_id").alias("label_id"),
        F.col("v.label").alias("label"),
        F.col("v.labelled_at").alias("labelled_at"),
        "decisions",
        "distinct_labels",
        label_status(F.col("v.label")).alias("status"),
        "last_labelled_at",
    )


def pair_images_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean captures joined with their usable current labels by key."""
    caps = clean_captures(images)
    labs = current_labels(labels).where(F.col("status") == "ok").select(*KEY, "label")
    return caps.join(labs, KEY).select(*KEY, "image_id", "height", "width", "pixels", "label")


def pairs_with_writer(images: DataFrame, labels: DataFrame) -> DataFrame:
    caps = clean_captures(images)
    labs = current_labels(labels).where(F.col("status") == "ok").select(*KEY, "label")
    return caps.join(labs, KEY)


def prepare_training_samples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Trainer input from captures: paired, dense sample ids per dataset and
    split by position, features scaled to [0, 1] and one-hot targets."""
    pairs = dense_index(pair_images_labels(images, labels), ["dataset", "split"], "position")
    return pairs.select(
        "dataset", "split", "sample_id", "position", "image_id", "height", "width", "label",
        scaled_features("pixels").alias("features"),
        one_hot("label", 10).alias("target"),
        "pixels",
    )


def prepared(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Paired captures with dense sample ids, keeping packed pixels only."""
    return dense_index(pair_images_labels(images, labels), ["dataset", "split"], "position")


def malformed_captures(images: DataFrame) -> DataFrame:
    """Quarantine list: every capture row failing a check, with the first reason
    and the raw record."""
    h, w, p = F.col("height"), F.col("width"), F.col("pixels")
    split = normalized_split("split")
    reason = (
        F.when(~F.coalesce(split.isin(*SPLITS), F.lit(False)), F.lit("bad_split"))
        .when(h.isNull() | w.isNull() | (h <= 0) | (w <= 0), F.lit("missing_size"))
        .when(p.isNull(), F.lit("null_pixels"))
        .when(F.octet_length(p) != h * w, F.lit("wrong_length"))
    )
    return images.select(
        "image_id", "dataset", "position", reason.alias("reason"),
        (h * w).cast("int").alias("expected_length"),
        F.octet_length(p).cast("int").alias("actual_length"),
        F.struct(*images.columns).alias("record"),
    ).where(F.col("reason").isNotNull())


def duplicate_captures(images: DataFrame) -> DataFrame:
    """Keys received more than once: how many rows and distinct pixel contents,
    whether the copies are identical, and which copy wins."""
    df = images.withColumn("split", normalized_split("split"))
    agg = df.groupBy(*KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.sha2("pixels", 256)).alias("_np"),
        F.max(F.col("pixels").isNull().cast("int")).alias("_has_null"),
        F.count_distinct(F.struct(F.sha2("pixels", 256), "height", "width", "writer_id", "captured_at")).alias("_variants"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max_by("image_id", F.struct("ingested_at", "image_id")).alias("winner_image_id"),
    )
    return agg.where(F.col("n_rows") >= 2).select(
        *KEY, "n_rows",
        (F.col("_np") + F.col("_has_null")).cast("long").alias("n_distinct_pixels"),
        (F.col("_variants") == 1).alias("identical"),
        "first_ingested_at", "last_ingested_at", "winner_image_id",
    )


def count_samples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Sample counts per dataset and split at each stage of cleaning."""
    raw = with_split(images).groupBy("dataset", "split").agg(
        F.count("*").alias("raw_rows"), F.count_distinct("position").alias("keys")
    )
    clean = clean_captures(images).groupBy("dataset", "split").agg(F.count("*").alias("clean"))
    paired = pair_images_labels(images, labels).groupBy("dataset", "split").agg(F.count("*").alias("paired"))
    return (
        raw.join(clean, ["dataset", "split"], "left")
        .join(paired, ["dataset", "split"], "left")
        .select(
            "dataset", "split", "raw_rows", "keys",
            F.coalesce("clean", F.lit(0)).cast("long").alias("clean"),
            F.coalesce("paired", F.lit(0)).cast("long").alias("paired"),
        )
    )


def class_balance(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Digit class counts and shares per dataset and split among trainable samples."""
    counts = pair_images_labels(images, labels).groupBy("dataset", "split", "label").agg(F.count("*").alias("n"))
    totals = counts.groupBy("dataset", "split").agg(F.sum("n").alias("_total"))
    return counts.join(totals, ["dataset", "split"]).select(
        "dataset", "split", "label", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def writer_volume(images: DataFrame) -> DataFrame:
    """Clean captures per dataset and writer (null writers form one group)."""
    counts = clean_captures(images).groupBy("dataset", "writer_id").agg(
        F.count("*").alias("n"), F.sum((F.col("split") == "test").cast("long")).alias("test_n")
    )
    totals = counts.groupBy("dataset").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "dataset").select(
        "dataset", "writer_id", "n", (F.col("n") / F.col("_total")).alias("share"), "test_n"
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Keys whose decisions carry at least two distinct non-null labels."""
    agg = with_split(labels).groupBy(*KEY).agg(
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.count_distinct("label_id").alias("decisions"),
        F.max_by("label", F.struct("labelled_at", "label_id")).alias("current_label"),
    )
    return agg.where(F.size("labels") >= 2).select(*KEY, "labels", "decisions", "current_label")


def unlabelled_captures(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean captures with no usable current label, and why."""
    caps = clean_captures(images).select(*KEY, "image_id")
    labs = current_labels(labels).select(*KEY, "status")
    return caps.join(labs, KEY, "left").where(F.coalesce(F.col("status") != "ok", F.lit(True))).select(
        *KEY, "image_id", F.coalesce(F.col("status"), F.lit("no_label")).alias("reason")
    )


def orphan_labels(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Label keys with no captured image at all, malformed rows included."""
    captured = images.select("dataset", normalized_split("split").alias("split"), "position")
    labs = current_labels(labels)
    return labs.join(captured, KEY, "left_anti").select(
        *KEY, "decisions", F.col("label").alias("current_label"), "last_labelled_at"
    )


def one_hot_labels(labels: DataFrame, num_classes: int = 10) -> tuple[DataFrame, DataFrame]:
    """(one-hot targets of usable current labels, quarantined keys with the
    value seen)."""
    cur = current_labels(labels)
    ok = cur.where((F.col("label") >= 0) & (F.col("label") < num_classes)).select(
        *KEY, "label", one_hot("label", num_classes).alias("target")
    )
    bad = cur.where(F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= num_classes)).select(
        *KEY, "label_id", F.col("label").alias("value"), "status"
    )
    return ok, bad


def train_test_overlap(images: DataFrame) -> DataFrame:
    """Clean test captures byte-identical to a clean training capture of the
    same dataset. Training images are aggregated by content first, so a common
    content (such as a blank image) joins once instead of once per copy."""
    caps = clean_captures(images).withColumn("_h", F.sha2("pixels", 256))
    train = caps.where(F.col("split") == "train").groupBy("dataset", "height", "width", "_h", "pixels").agg(
        F.count("*").alias("train_matches"), F.min("position").alias("first_train_position")
    )
    test = caps.where(F.col("split") == "test").select("dataset", "position", "image_id", "height", "width", "_h", "pixels")
    return test.join(train, ["dataset", "height", "width", "_h", "pixels"]).select(
        "dataset", "position", "image_id", "train_matches", "first_train_position"
    )


def duplicate_pixel_groups(images: DataFrame) -> DataFrame:
    """Groups of clean captures with byte-identical images under different keys."""
    caps = clean_captures(images)
    agg = caps.groupBy("height", "width", F.md5("pixels").alias("pixels_md5"), "pixels").agg(
        F.count("*").alias("members"),
        F.array_sort(F.collect_set("dataset")).alias("datasets"),
    )
    blank = F.col("pixels") == F.unhex(F.repeat(F.lit("00"), F.octet_length("pixels")))
    return agg.where(F.col("members") >= 2).select(
        "pixels_md5", "height", "width", "members", "datasets", blank.alias("blank")
    )


def label_noise_candidates(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled clean captures whose current label disagrees with the most
    common label among byte-identical clean captures of the same size.

    Identical images should carry one digit, so a minority label inside a
    content group marks a likely labelling error. Label counts are aggregated
    per (content, label) first, so a frequent content (such as a blank image)
    never gathers its rows in one task. Ties for the most common label go to
    the smaller digit. Groups need at least two labelled members."""
    pairs = pair_images_labels(images, labels).withColumn("_h", F.sha2("pixels", 256))
    content = ["height", "width", "_h"]
    per_label = pairs.groupBy(*content, "label").agg(F.count("*").alias("votes"))
    majority = per_label.groupBy(*content).agg(
        F.max_by("label", F.struct("votes", -F.col("label"))).alias("majority_label"),
        F.max("votes").alias("majority_votes"),
        F.sum("votes").alias("members"),
    ).where(F.col("members") >= 2)
    return pairs.join(majority, content).where(F.col("label") != F.col("majority_label")).select(
        *KEY, "image_id", "label", "majority_label", "majority_votes", "members"
    )
