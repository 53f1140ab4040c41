"""What changed between two versions of a table, and how to bring a table up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignore: tuple[str, ...] = ()) -> DataFrame:
    """The rows by which two versions with the same columns differ: ``keys``, change
    ('insert', 'delete' or 'update'), and the other columns as the structs old and new,
    null where the row is absent. A difference in the columns ``ignore`` alone is none.

    Both versions meet in one aggregate, so nothing is joined. Null keys are keys like
    any other, and of rows that repeat a key the one with the largest values counts."""
    values = [c for c in before.columns if c not in keys]
    row = F.struct(*values)
    none = F.lit(None).cast(before.select(row).schema[0].dataType)
    versions = before.select(*keys, row.alias("old"), none.alias("new")).unionByName(
        after.select(*keys, none.alias("old"), row.alias("new")))
    met = versions.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    compared = lambda side: F.struct(*(F.col(side)[c].alias(c) for c in values if c not in ignore))
    change = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
              .when(~compared("old").eqNullSafe(compared("new")), "update"))
    return met.select(*keys, change.alias("change"), "old", "new").where("change is not null")


def with_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` after ``changes`` as ``table_changes`` gives them."""
    values = [c for c in table.columns if c not in keys]
    row = F.struct(*values)
    both = table.select(*keys, F.lit(False).alias("changed"), row.alias("row")).unionByName(
        changes.select(*keys, F.lit(True).alias("changed"), F.col("new").alias("row")))
    latest = both.groupBy(*keys).agg(F.max_by("row", F.struct("changed", "row")).alias("row"))
    return latest.where("row is not null").select(*keys, "row.*").select(*table.columns)
