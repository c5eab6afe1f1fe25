"""Raw race-history tables as delivered.

Each table is one Parquet dataset named ``<table>.parquet`` inside a delivery
folder, with the column names of the source exports.  Text columns stay text;
nothing is cleaned here, so profiling jobs see the data exactly as delivered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Delivery order: fixed lookups first, then the growing tables.
RAW_TABLES = [
    "circuits", "status_codes", "constructors", "drivers", "races",
    "results", "qualifying", "pit_stops", "driver_careers",
]


def _schema(spec: str) -> StructType:
    types = {"long": LongType(), "string": StringType(), "double": DoubleType(), "boolean": BooleanType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Declared schemas of the raw tables; used by streaming readers and CSV loads.
RAW_SCHEMAS: dict[str, StructType] = {
    "circuits": _schema(
        "circuitId long, circuitRef string, name string, location string, country string,"
        " lat double, lng double, alt string, url string"),
    "status_codes": _schema("statusId long, status string"),
    "constructors": _schema(
        "constructorId long, constructorRef string, name string, nationality string, url string"),
    "drivers": _schema(
        "driverId long, driverRef string, number string, code string, forename string,"
        " surname string, dob string, nationality string, url string"),
    "races": _schema(
        "raceId long, year long, round long, circuitId long, name string, date string,"
        " time string, url string, seriesId long"),
    "results": _schema(
        "resultId long, raceId long, driverId long, constructorId long, number string, grid long,"
        " position string, positionText string, positionOrder long, points double, laps long,"
        " time string, milliseconds string, fastestLap string, rank string,"
        " fastestLapTime string, fastestLapSpeed string, statusId long"),
    "qualifying": _schema(
        "qualifyId long, raceId long, driverId long, constructorId long, number long,"
        " position long, q1 string, q2 string, q3 string"),
    "pit_stops": _schema(
        "raceId long, driverId long, stop long, lap long, time string, duration string,"
        " milliseconds long"),
    "driver_careers": _schema(
        "Driver string, Nationality string, Seasons long, Championships long,"
        " Race_Entries long, Race_Starts long, Pole_Positions long, Race_Wins long,"
        " Podiums long, Fastest_Laps long, Points double, Active boolean,"
        " Win_Rate double, Podium_Rate double"),
}


def raw_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read one raw table as delivered."""
    return spark.read.parquet(raw_path(raw_dir, name))


@dataclass
class RawTables:
    """Lazy access to the raw tables of one delivery folder."""

    spark: SparkSession
    raw_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.raw_dir, name)
        return self._cache[name]

    def path(self, name: str) -> str:
        return raw_path(self.raw_dir, name)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RawTables":
        """Wrap DataFrames that stand in for a delivery (for example CSV loads or a stream batch)."""
        return cls(spark, "", dict(frames))
