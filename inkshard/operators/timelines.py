"""What held at a moment: running values over time for groups of any size.

A window over a whole group would send it to one task. Here time is cut into buckets:
a window runs within each bucket, and every bucket hands its end value on to the later
ones through a small table. As-of joins and counts of open intervals are running values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMBINE = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest), "min": (F.min, F.least)}


def running(rows: DataFrame, keys: list[str], at: str, order: list[str], width: int, values: dict[str, str]) -> DataFrame:
    """``rows`` with running values: for each column of ``values`` the sum, max or min,
    as it names, over the rows of the same ``keys`` up to this one in the order of the
    long column ``at`` and the columns ``order``. Nulls are skipped. Time is cut into
    buckets of ``width``, which should hold what a task can sort. Null keys match each
    other; rows with a null ``at`` come first."""
    safe = [f"_key{i}" for i in range(len(keys))]
    bucket = F.floor(F.col(at) / width)
    rows = rows.select("*", F.coalesce(bucket, F.lit(-2**62)).alias("_bucket"),
                       *(F.struct(F.col(k)).alias(s) for k, s in zip(keys, safe)))
    totals = rows.groupBy(*safe, "_bucket").agg(*(COMBINE[how][0](c).alias(c) for c, how in values.items()))
    earlier = Window.partitionBy(*safe).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*safe, "_bucket", *(COMBINE[how][0](c).over(earlier).alias(f"_carried_{c}") for c, how in values.items()))
    inside = Window.partitionBy(*safe, "_bucket").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0)

    def value(c: str, how: str) -> Column:
        own, before = COMBINE[how][0](c).over(inside), F.col(f"_carried_{c}")
        return F.when(own.isNull(), before).when(before.isNull(), own).otherwise(COMBINE[how][1](own, before)).alias(c)

    kept = [c for c in rows.columns if c not in (*values, "_bucket", *safe)]
    return rows.join(carried, [*safe, "_bucket"]).select(*kept, *(value(c, how) for c, how in values.items()))


def as_of(facts: DataFrame, events: DataFrame, keys: list[str], at: str, since: str, ties: str, width: int) -> DataFrame:
    """``facts`` with ``event``, a struct of the latest row of ``events`` for the same
    ``keys`` whose timestamp ``since`` is not after the fact's ``at``; ties go to the larger
    value of the column ``ties``. It is null if there was none yet."""
    moment = lambda c: F.unix_micros(F.col(c)).alias("_at")
    event = F.struct(since, ties, *(c for c in events.columns if c not in (*keys, since, ties)))
    ends = events.where(F.col(since).isNotNull()).select(*keys, moment(since), F.lit(0).alias("_kind"), event.alias("event"),
                                                         F.lit(None).cast(facts.select(F.struct("*")).schema[0].dataType).alias("_fact"))
    asked = facts.select(*keys, moment(at), F.lit(1).alias("_kind"), F.lit(None).cast(ends.schema["event"].dataType).alias("event"),
                         F.struct(*facts.columns).alias("_fact"))
    found = running(ends.unionByName(asked), keys, "_at", ["_kind"], width, {"event": "max"})
    return found.where("_kind = 1").select("_fact.*", "event")


def open_at(intervals: DataFrame, moments: DataFrame, key: str, begin: str, end: str, at: str, width: int) -> DataFrame:
    """``moments`` with n_open, how many ``intervals`` of the same ``key`` hold the moment
    ``at`` (begin included, end excluded), and oldest, the smallest begin among them.

    No interval is compared with a moment. The count is the begins so far less the ends
    so far. For the oldest, take intervals by their begin and keep those that end later
    than all before them: the first of these that ends after the moment is the oldest
    open one, if it has begun."""
    micros = lambda c: F.unix_micros(F.col(c))
    spans = intervals.where(F.col(end) > F.col(begin)).select(F.col(key).alias("_group"), micros(begin).alias("_begin"), micros(end).alias("_end"))
    spans = spans.groupBy("_group", "_begin", "_end").agg(F.count(F.lit(1)).alias("_n"))
    fact = F.struct(*moments.columns)
    none = F.lit(None).cast(moments.select(fact).schema[0].dataType)
    edge = lambda when, sign: spans.select("_group", F.col(when).alias("_at"), F.lit(0).alias("_kind"), (sign * F.col("_n")).alias("n_open"), none.alias("_fact"))
    asked = moments.select(F.col(key).alias("_group"), micros(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("n_open"), fact.alias("_fact"))
    counted = running(edge("_begin", 1).unionByName(edge("_end", -1)).unionByName(asked), ["_group"], "_at", ["_kind"], width, {"n_open": "sum"})

    longest = running(spans.select("_group", "_begin", "_end", F.col("_end").alias("_latest")), ["_group"], "_begin", ["_end"], width, {"_latest": "max"})
    # Of equal latest ends, the first begin counts. Time runs backwards from here on.
    records = longest.where("_latest = _end").groupBy("_group", "_end").agg(F.min("_begin").alias("_oldest"))
    back = records.select("_group", (-F.col("_end")).alias("_at"), F.lit(0).alias("_kind"), "_oldest", F.lit(None).cast("long").alias("n_open"), none.alias("_fact"))
    asked = counted.where("_kind = 1").select("_group", (-F.col("_at")).alias("_at"), F.lit(-1).alias("_kind"), F.lit(None).cast("long").alias("_oldest"), "n_open", "_fact")
    found = running(back.unionByName(asked), ["_group"], "_at", ["_kind"], width, {"_oldest": "min"})
    return found.where("_kind = -1").select("_fact.*", "n_open", F.when(F.col("n_open") > 0, F.timestamp_micros("_oldest")).alias("oldest"))
