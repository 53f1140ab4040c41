"""Jobs that show what changed: in the training data between two moments, and in IDX
files that landed again."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkshard.operators import captures
from inkshard.operators.changes import table_changes
from inkshard.session import read_table
from inkshard.sources import idx

JULY, OCTOBER = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (7, 10))


def trainable_before(images: DataFrame, labels: DataFrame, moment: datetime) -> DataFrame:
    """The labelled captures that a training at ``moment`` would have used, with a digest
    in place of their pixels, so that no image is shuffled."""
    usable = captures.with_split(images).where((F.col("ingested_at") < moment) & captures.well_formed())
    newest = captures.latest_per_key(usable.withColumn("content", F.sha2("pixels", 256)), ["image_id", "height", "width", "content"])
    current = captures.current_labels(labels.where(F.col("labelled_at") < moment)).where("status = 'ok'")
    return newest.join(current.select(*captures.KEY, "label"), captures.KEY)


def training_set_changes(spark: SparkSession, root: str, earlier: datetime = JULY, later: datetime = OCTOBER) -> DataFrame:
    """Captures that a training at ``later`` uses and one at ``earlier`` didn't, or the
    reverse, or with another image or label, to decide which models need retraining. An
    image that was only ingested again is no change."""
    images, labels = read_table(spark, root, "digit_images"), read_table(spark, root, "digit_labels")
    found = table_changes(trainable_before(images, labels, earlier), trainable_before(images, labels, later),
                          captures.KEY, ignore=("image_id",))
    image = lambda side: F.struct(*(F.col(side)[c].alias(c) for c in ("height", "width", "content")))
    return found.select(
        *captures.KEY, "change", F.coalesce("new.image_id", "old.image_id").alias("image_id"),
        F.col("old.label").alias("old_label"), F.col("new.label").alias("new_label"),
        F.when(F.col("change") == "update", image("old") != image("new")).alias("image_changed"))


def relanded_idx_changes(spark: SparkSession, root: str) -> DataFrame:
    """Record by record, how each new version of an IDX file differs from the usable one
    before it, so that trainings on the old one can be judged.

    Only files with several usable versions are decoded. Their records spread over all
    tasks, so that one large file keeps no task busy alone."""
    files = read_table(spark, root, "idx_files")
    version = ["path", "modified_at"]
    usable = idx.file_facts(files).where("status = 'ok'").groupBy(*version).agg(
        *(F.first(c).alias(c) for c in ("kind", "n", "height", "width")))
    order = Window.partitionBy("path").orderBy("modified_at")
    usable = usable.select("*", F.lag("modified_at").over(order).alias("earlier"), F.lead("modified_at").over(order).alias("later"))
    relanded = usable.where("earlier is not null or later is not null")
    stored = files.where("content is not null").select(*version, "content").join(relanded, version)

    # One name for a version and the moments around it, which decoding carries along.
    name = F.to_json(F.struct("path", *(F.unix_micros(c).alias(c) for c in ("earlier", "modified_at", "later"))))
    stored = stored.withColumn("path", name)
    none = lambda kind: F.lit(None).cast(kind)
    images = stored.where("kind = 'images'").select(
        "path", "content", "n", "height", "width", none("long").alias("start"), none("long").alias("end"))
    pictures = images.mapInArrow(idx.decode_images, idx.IMAGE_RECORD).withColumnRenamed("pixels", "record")
    digits = stored.where("kind = 'labels'").select("path", "content", "n").mapInArrow(idx.decode_labels, idx.LABEL_RECORD).select(
        "path", "sample_id", none("int").alias("height"), none("int").alias("width"),
        F.unhex(F.lpad(F.hex(F.col("label").cast("long")), 2, "0")).alias("record"))
    place = F.from_json("path", "path string, earlier long, modified_at long, later long")
    records = pictures.unionByName(digits).withColumn("place", place)

    def seen_from(moment: str, other: str) -> DataFrame:
        """All records under the version that compares them, if there is one."""
        return records.where(f"place.{other} is not null").select(
            F.col("place.path").alias("path"), F.timestamp_micros(f"place.{moment}").alias("modified_at"), "sample_id",
            "height", "width", "record")

    found = table_changes(seen_from("later", "later"), seen_from("modified_at", "earlier"), [*version, "sample_id"])
    return found.select(*version, "sample_id", "change", F.col("old.record").alias("old_record"), F.col("new.record").alias("new_record"))
