"""Pit-stop work per driver and race.

The delivery repeats some stop rows as exact copies, so each (race, driver,
stop) counts once.  The rows are clustered once on (race, driver): both the
de-duplication and the per-race aggregate reuse that partitioning, so the
table is shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pit_stop_summary(pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    stops = (
        pit_stops.repartition("raceId", "driverId")
        .dropDuplicates(["raceId", "driverId", "stop"])
        .groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.sum("milliseconds").alias("total_ms"),
            F.max("milliseconds").alias("longest_ms"),
            F.min("lap").alias("first_stop_lap"),
        )
    )
    season = races.select("raceId", F.col("seriesId").alias("series_id"), F.col("year").cast("int").alias("year"))
    return stops.join(season, "raceId", "inner").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "series_id", "year", "stops",
        "total_ms", (F.col("total_ms") / F.col("stops")).alias("mean_ms"), "longest_ms", "first_stop_lap",
    )
