"""Driver career statistics from a second source, matched by name.

The career source has no driver id, so rows are matched on a normalised
name (NFC, case-folded, trimmed, inner white space collapsed).  A match is
accepted only when exactly one distinct career row and exactly one driver
share that name; otherwise the driver is reported as ambiguous (or
unmatched when no career row has the name), never guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.names import full_name, name_key
from paddock.plans.features import driver_season_scorecard
from paddock.plans.warehouse import Warehouse

CAREER_COLUMNS = [
    ("Championships", "championships"), ("Race_Wins", "race_wins"), ("Podiums", "podiums"),
    ("Win_Rate", "win_rate"), ("Podium_Rate", "podium_rate"),
]


#: Measures that both the career rows and the race results hold.
AUDITED = [
    ("Race_Entries", "race_entries"), ("Race_Wins", "race_wins"), ("Podiums", "podiums"),
    ("Points", "points"), ("Championships", "championships"),
]


def driver_career_enrichment(
    dim_driver: DataFrame, careers: DataFrame, columns: list[tuple[str, str]] = CAREER_COLUMNS
) -> DataFrame:
    """Every driver with the state of the match and, where it is certain, the career's `columns`."""
    # Exact repeats of a career row count once.
    distinct_careers = careers.distinct().withColumn("_key", name_key(F.col("Driver")))
    per_name = distinct_careers.filter(F.col("_key").isNotNull()).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_careers"),
        F.any_value(F.struct(*[F.col(src).alias(dst) for src, dst in columns])).alias("_career"),
    )
    drivers = dim_driver.withColumn("_key", name_key(full_name("forename", "surname")))
    namesakes = drivers.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("_drivers"))
    joined = drivers.join(namesakes, "_key", "left").join(per_name, "_key", "left")
    matched = (F.col("_careers") == 1) & (F.col("_drivers") == 1)
    status = (
        F.when(F.col("_careers").isNull(), F.lit("unmatched"))
        .when(matched, F.lit("matched"))
        .otherwise(F.lit("ambiguous"))
    )
    return joined.select(
        "driver_key", "driver_id", "forename", "surname", status.alias("match_status"),
        *[F.when(matched, F.col(f"_career.{dst}")).alias(dst) for _, dst in columns],
    )


def career_source_audit(wh: Warehouse) -> DataFrame:
    """Career figures of matched drivers next to the totals of their race results, one row a measure."""
    careers = driver_career_enrichment(wh.dim_driver, wh.raw["driver_careers"], AUDITED).where("match_status = 'matched'")
    totals = wh.results().groupBy("driver_key").agg(
        F.count_distinct("race_key").alias("race_entries"),
        F.count_if(F.col("position_order") == 1).alias("race_wins"),
        F.count_if(F.col("position_order") <= 3).alias("podiums"),
        F.sum("points").alias("points"),
    )
    titles = driver_season_scorecard(wh).where("season_position = 1").groupBy("driver_key").agg(F.count(F.lit(1)).alias("championships"))
    found = totals.join(titles, "driver_key", "left").withColumnRenamed("driver_key", "key")
    measures = F.array(*[
        F.struct(F.lit(name).alias("measure"), careers[name].cast("double").alias("career_value"),
                 F.coalesce(found[name].cast("double"), F.lit(0.0)).alias("results_value"))
        for _, name in AUDITED
    ])
    return careers.join(found, F.col("driver_key") == F.col("key"), "left").select("driver_id", F.inline(measures)).withColumn(
        "difference", F.col("career_value") - F.col("results_value")
    )
