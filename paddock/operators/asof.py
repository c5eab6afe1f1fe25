"""As-of join: to each row, the latest one of another table from before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame, keys: Sequence[str], time: str, ties: Sequence[str]) -> DataFrame:
    """`rows` with a struct `latest`: the history row of the same keys with the latest earlier time.

    Rows of the same time never count. Of several at the latest time the one that `ties` sort
    last is taken; without any earlier row, or without a time, `latest` is null. Both tables go
    through one sort per key instead of a join, so no pair of rows is ever built.
    """
    own, seen = F.struct(*rows.columns), F.struct(*history.columns)
    asked = rows.select(*keys, time, F.lit(False).alias("past"), own.alias("row"))
    known = history.where(F.col(time).isNotNull()).select(*keys, time, F.lit(True).alias("past"), seen.alias("seen"))
    order = Window.partitionBy(*keys).orderBy(F.col(time).asc_nulls_first(), "past", *[f"seen.{tie}" for tie in ties])
    events = asked.unionByName(known, allowMissingColumns=True)
    latest = F.last("seen", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("latest", latest).where("not past").select("row.*", "latest")
