"""Pace over a season: lap records, pit crews, and qualifying against race speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse


def _positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def fastest_lap_records(wh: Warehouse) -> DataFrame:
    """Fastest race lap per circuit and season, with the driver who holds it.

    On equal times the earlier race counts, then the lower result id.
    """
    circuits = wh.dim_circuit.select("circuit_key", "circuit_id", F.col("name").alias("circuit_name"))
    laps = wh.results().filter(F.col("fastest_lap_ms") > 0).join(F.broadcast(circuits), "circuit_key")
    order = F.struct(
        "fastest_lap_ms", F.col("race_date").isNull().alias("undated"), "race_date", "result_id", "driver_key", "forename", "surname"
    )
    return laps.groupBy("circuit_id", "circuit_name", "series_id", "year").agg(F.min(order).alias("_best")).select(
        "circuit_id", "circuit_name", "series_id", "year", "_best.fastest_lap_ms", "_best.result_id", "_best.race_date",
        "_best.driver_key", "_best.forename", "_best.surname",
    )


def pit_stop_team_season(wh: Warehouse) -> DataFrame:
    """Pit stops and their median time per constructor and season.

    A stop belongs to the constructor that the driver drove for in that race, and to each of
    them if there were several. Stops delivered twice count once.
    """
    stops = wh.raw["pit_stops"].groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop"
    ).agg(F.min("milliseconds").alias("milliseconds"))
    entries = wh.results().select(
        "race_id", "driver_id", "constructor_key", "constructor_name", "series_id", "year"
    ).distinct()
    return stops.join(entries, ["race_id", "driver_id"]).groupBy("constructor_key", "constructor_name", "series_id", "year").agg(
        F.count(F.lit(1)).alias("stops"), F.median("milliseconds").alias("median_stop_ms")
    )


def qualifying_vs_race_pace(wh: Warehouse) -> DataFrame:
    """Mean gaps in percent to the fastest qualifying time and race lap, per driver and season.

    Only races in which the driver has both times count for that driver. The entries of a race are
    brought together first: nearly every driver has one, so adding them up earlier saves nothing.
    """
    field = Window.partitionBy("race_key")

    def gap(best: str) -> Column:
        return 100 * (F.col(best) / F.min(best).over(field) - 1)

    qualifying = wh.qualifying().repartition("race_key").groupBy("race_key", "driver_key").agg(
        F.min(F.least(*[_positive(c) for c in ("q1_ms", "q2_ms", "q3_ms")])).alias("best")
    ).select("race_key", "driver_key", gap("best").alias("qualifying_gap"))
    race = wh.results().repartition("race_key").groupBy("race_key", "driver_key", "forename", "surname", "series_id", "year").agg(
        F.min(_positive("fastest_lap_ms")).alias("best")
    ).select("race_key", "driver_key", "forename", "surname", "series_id", "year", gap("best").alias("race_gap"))
    both = race.join(qualifying, ["race_key", "driver_key"]).filter("race_gap is not null and qualifying_gap is not null")
    return both.groupBy("driver_key", "forename", "surname", "series_id", "year").agg(
        F.count(F.lit(1)).alias("races"),
        F.avg("qualifying_gap").alias("qualifying_gap_pct"),
        F.avg("race_gap").alias("race_gap_pct"),
    ).withColumn("pace_change_pct", F.col("race_gap_pct") - F.col("qualifying_gap_pct"))
