"""Writing sessions: runs of a writer's captures without a longer pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkshard.functions.columns import normalized_split

HOUR = 3_600_000_000
CAPTURE = ["dataset", "split", "position"]


def hourly(captures: DataFrame) -> DataFrame:
    """Each capture once per writer and clock hour, with its first and last time there.
    Tables of this form can be added up and made hourly again."""
    return captures.groupBy("writer_id", F.floor(F.unix_micros("first_at") / HOUR).alias("hour"), *CAPTURE).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def hourly_captures(images: DataFrame) -> DataFrame:
    """The ``hourly`` table of capture rows with a known writer."""
    return hourly(images.where("writer_id is not null").select(
        "writer_id", "dataset", normalized_split("split").alias("split"), "position",
        F.col("captured_at").alias("first_at"), F.col("captured_at").alias("last_at")))


def in_sessions(hours: DataFrame) -> DataFrame:
    """``hours`` with session_start and session_end. A session ends where an hour or more
    passes until the writer's next capture.

    Captures of one clock hour always belong together. Only whole hours are therefore put
    in order, at most 24 a day, however much a writer has written."""
    spans = hours.groupBy("writer_id", "hour").agg(F.min("first_at").alias("begin"), F.max("last_at").alias("end"))
    order = Window.partitionBy("writer_id").orderBy("hour")
    pause = F.unix_micros("begin") - F.unix_micros(F.lag("end").over(order))
    spans = spans.withColumn("opens", F.when(F.coalesce(pause >= HOUR, F.lit(True)), F.col("begin")))
    spans = spans.withColumn("session_start", F.max("opens").over(order))
    whole = Window.partitionBy("writer_id", "session_start")
    bounds = spans.select("writer_id", "hour", "session_start", F.max("end").over(whole).alias("session_end"))
    return hours.join(bounds, ["writer_id", "hour"])


def session_sizes(placed: DataFrame) -> DataFrame:
    """One row per writer and session, counting a capture once however often it came."""
    return placed.groupBy("writer_id", "session_start", "session_end").agg(
        F.count_distinct(F.struct(*CAPTURE)).alias("captures"))
