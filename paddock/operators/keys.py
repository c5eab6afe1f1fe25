"""Dense surrogate keys that survive re-runs and scale.

Keys number the rows 1..n by natural id ascending, identically on every run.
A global ``row_number()`` would pull every row into one task, and
``monotonically_increasing_id`` depends on partitioning, so instead the ids
are cut at their quantiles into buckets of about equal size: rows are numbered
inside each bucket (one task per bucket, in parallel) and each bucket adds the
number of rows in all lower buckets.  There are as many buckets as shuffle
partitions, and only their row counts are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cuts_of(df: DataFrame, id_col: str, buckets: int) -> DataFrame:
    shares = [i / buckets for i in range(1, buckets)]
    return df.agg(F.percentile_approx(F.col(id_col).cast("long"), F.array(*map(F.lit, shares)), 10_000).alias("cuts"))


def _buckets(df: DataFrame) -> int:
    return max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def key_cuts(frames: dict[str, tuple[DataFrame, str]]) -> dict[str, list[int]]:
    """Ids that cut several tables into even buckets, gathered in one Spark job."""
    parts = [_cuts_of(df, id_col, _buckets(df)).select(F.lit(name).alias("table"), "cuts")
             for name, (df, id_col) in frames.items()]
    return {r["table"]: r["cuts"] or [] for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}


def with_bucket(df: DataFrame, id_col: str, cuts: Sequence[int]) -> DataFrame:
    """Add ``_bucket``, the number of cuts up to the id (NULL for a NULL id).

    The cuts are searched by halves: there are more of them on larger tables, and
    comparing every id with each would take longer per row there.
    """
    ordered = sorted(set(cuts))
    bounds = F.array(*[F.lit(int(c)).cast("long") for c in ordered])
    found = df.withColumn("_bucket", F.when(F.col(id_col).isNotNull(), 0))
    for power in reversed(range(len(ordered).bit_length())):
        step = 1 << power
        further = F.get(bounds, F.col("_bucket") + (step - 1)) <= F.col(id_col)
        found = found.withColumn("_bucket", F.col("_bucket") + F.when(further, step).otherwise(0))
    return found


def dense_keys(
    df: DataFrame,
    id_col: str,
    key_col: str,
    key_type: str = "int",
    cuts: list[int] | None = None,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add ``key_col`` numbering rows densely by ``id_col`` ascending, NULL ids last; the key comes first.

    Ids must be unique for the numbering to be deterministic, or the columns
    ``ties`` must order the rows that share one; the loaders reject duplicates
    as a constraint violation before publishing.  ``cuts``
    gathered earlier (see ``key_cuts``) may be passed in; stale ones cost
    balance, never correctness.
    """
    if cuts is None:
        cuts = key_cuts({key_col: (df, id_col)})[key_col]
    bucketed = with_bucket(df, id_col, cuts)
    lower = Window.orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
        .select(F.col("_bucket").alias("_offset_bucket"), F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_offset"))
    )
    numbered = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in (id_col, *ties)]))
    )
    return (
        numbered.join(F.broadcast(offsets), F.col("_bucket").eqNullSafe(F.col("_offset_bucket")))
        .withColumn(key_col, (F.col("_offset") + F.col("_rn")).cast(key_type))
        .select(F.col(key_col), *[F.col(c) for c in df.columns])
    )
