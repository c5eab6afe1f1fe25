"""Unbroken runs of results, and how far cars get before they fail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.status import FINISHED, MECHANICAL
from paddock.plans.features import results_base
from paddock.plans.warehouse import Warehouse

CAREER = ["driver_key", "series_id"]


def streak_conditions() -> dict[str, Column]:
    """What the results of each kind of streak have in common."""
    return {
        "win": F.col("position_order") == 1,
        "podium": F.col("position_order") <= 3,
        "points": F.col("points") > 0,
        "retirement": F.col("status_category") != FINISHED,
    }


def result_streaks(wh: Warehouse, across_seasons: bool = True) -> DataFrame:
    """The longest run of every kind per driver and series; the earliest of equally long ones.

    Results of one kind belong to the same run when the driver had the same number of other
    results before each of them. All kinds are counted over one sort of a driver's results, and
    the groups that follow are parts of the same partitions, so rows are shuffled once.
    """
    career = Window.partitionBy(*CAREER).orderBy(F.col("race_date").asc_nulls_last(), "result_id")
    met = {name: F.coalesce(condition, F.lit(False)) for name, condition in streak_conditions().items()}
    counted = results_base(wh).select(
        *CAREER, "forename", "surname", "year", "race_date", "result_id", F.row_number().over(career).alias("place"),
        *[F.struct(F.lit(name).alias("streak"), each.alias("met"), F.count_if(~each).over(career).alias("broken")).alias(name) for name, each in met.items()],
    )
    rows = counted.withColumn("s", F.explode(F.array(*met))).where("s.met")
    run = [*CAREER, "forename", "surname", "s.streak", "s.broken", *([] if across_seasons else ["year"])]
    end = F.struct("place", "result_id", "race_date")
    runs = rows.groupBy(*run).agg(F.count(F.lit(1)).alias("length"), F.min(end).alias("first"), F.max(end).alias("last"))
    longest = F.min_by(F.struct("length", "first", "last"), F.struct(-F.col("length"), F.col("first.place")))
    return runs.groupBy(*CAREER, "forename", "surname", "streak").agg(longest.alias("run")).select(
        "driver_key", "forename", "surname", "series_id", "streak", "run.length",
        F.col("run.first.result_id").alias("first_result_id"), F.col("run.last.result_id").alias("last_result_id"),
        F.col("run.first.race_date").alias("first_race_date"), F.col("run.last.race_date").alias("last_race_date"),
    )


def mechanical_survival(wh: Warehouse) -> DataFrame:
    """Share of a constructor's cars still without a mechanical failure after a number of laps.

    A car that stops for another reason, or finishes, counts among those at risk up to its own
    laps. Cars are counted per number of laps first, so a team with very many of them reaches
    the running figures as a few hundred rows a season.
    """
    season = ["constructor_key", "constructor_name", "series_id", "year"]
    cars = wh.results().where("status_key is not null and laps is not null").groupBy(*season, "laps").agg(
        F.count(F.lit(1)).alias("cars"), F.count_if(F.col("status_category") == MECHANICAL).alias("failures")
    )
    by_laps = Window.partitionBy(*season)
    as_far = by_laps.orderBy(F.col("laps").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = by_laps.orderBy("laps").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cars.withColumn("at_risk", F.sum("cars").over(as_far))
        .where("failures > 0")
        .withColumn("surviving_share", F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far))
        .select(*season, "laps", "at_risk", "failures", "surviving_share")
    )
