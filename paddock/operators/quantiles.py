"""Grouped quantiles for box plots.

``exact_quartiles`` first counts each (group, value) pair, which combines
map-side, so a group that holds a third of all rows still reaches the
quantile step as one row per distinct value.  Ranks are then found with a
running count over those few rows per group, and the quartiles interpolate
linearly between neighbours at position p(n-1).

``approx_quartiles`` uses Spark's mergeable quantile sketch for very large
groups of continuous values; it returns actual values within a stated rank
error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def exact_quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, min, q1, median, q3 (linear interpolation, doubles), max."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        hist.withColumn("_upto", F.sum("_c").over(by_value))
        .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
        .withColumn("_from", F.col("_upto") - F.col("_c"))
    )
    picks = []
    for name, p in QUARTILES:
        pos = (F.col("_n") - 1) * p
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_from") <= rank) & (rank < F.col("_upto"))
            picks.append(F.min(F.when(hit, F.col(value))).alias(f"_{name}_{side}"))
    agg = ranked.groupBy(group).agg(
        F.first("_n").alias("count"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        *picks,
    )
    out = [group, "count", "min"]
    for name, p in QUARTILES:
        pos = (F.col("count") - 1) * p
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        out.append((lo + (hi - lo) * frac).alias(name))
    out.append("max")
    return agg.select(*out)


def approx_quartiles(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count, min and max; quartiles from the sketch (rank error about 1/accuracy)."""
    rows = df.filter(F.col(value).isNotNull())
    qs = F.percentile_approx(value, [p for _, p in QUARTILES], accuracy)
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("count"), F.min(value).alias("min"), qs.alias("_qs"), F.max(value).alias("max")
    ).select(
        group, "count", "min",
        *[F.col("_qs")[i].alias(name) for i, (name, _) in enumerate(QUARTILES)],
        "max",
    )
