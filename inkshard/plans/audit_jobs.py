"""Jobs that look back: which labels were in force, and which captures were on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.operators import captures
from inkshard.operators.timelines import as_of, open_at
from inkshard.session import read_table

HOUR = 3_600_000_000
MONTH = 720 * HOUR


def labels_at_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every capture with the label decision in force when it was ingested, to see what
    a training on that day could have used. Later decisions change nothing."""
    images = captures.with_split(read_table(spark, root, "digit_images")).select(*captures.KEY, "image_id", "ingested_at")
    labels = captures.with_split(read_table(spark, root, "digit_labels")).select(*captures.KEY, "label_id", "label", "labelled_at")
    found = as_of(images, labels, captures.KEY, "ingested_at", "labelled_at", "label_id", MONTH)
    return found.select("image_id", "ingested_at", "event.label_id", "event.label", "event.labelled_at")


def captures_in_transit(spark: SparkSession, root: str) -> DataFrame:
    """For every labelling decision, how many captures of its dataset were taken but not
    yet ingested, and for how many seconds the oldest had waited."""
    images = read_table(spark, root, "digit_images").select("dataset", "captured_at", "ingested_at")
    labels = read_table(spark, root, "digit_labels").select("label_id", "dataset", "labelled_at").dropDuplicates(["label_id"])
    found = open_at(images, labels, "dataset", "captured_at", "ingested_at", "labelled_at", HOUR)
    waited = (F.unix_micros("labelled_at") - F.unix_micros("oldest")) / 1e6
    return found.select("label_id", "dataset", "labelled_at", F.col("n_open").alias("in_transit"), waited.alias("oldest_seconds"))
