"""Small made-up deliveries for tests: every name, id and number here is invented."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from paddock.sources.raw import RAW_SCHEMAS, RawTables

N = "\\N"


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def driver(i: int, forename: str, surname: str, **kw) -> dict:
    return {"driverId": i, "driverRef": surname.lower(), "number": N, "code": N, "forename": forename,
            "surname": surname, "dob": "1990-01-01", "nationality": "Invented", "url": f"u{i}", **kw}


def race(i: int, year: int, rnd: int, series: int = 1, circuit: int = 1, date: str | None = None) -> dict:
    return {"raceId": i, "year": year, "round": rnd, "circuitId": circuit, "name": f"Race {i}",
            "date": date or (dt.date(year, 1, 1) + dt.timedelta(days=7 * rnd)).isoformat(), "time": N, "url": f"r{i}", "seriesId": series}


def result(i: int, race_id: int, driver_id: int, constructor_id: int, order: int, grid: int | None = None,
           points: float = 0.0, status: int = 1, **kw) -> dict:
    return {"resultId": i, "raceId": race_id, "driverId": driver_id, "constructorId": constructor_id,
            "number": "1", "grid": order if grid is None else grid, "position": str(order),
            "positionText": str(order), "positionOrder": order, "points": points, "laps": 50,
            "time": N, "milliseconds": N, "fastestLap": N, "rank": N, "fastestLapTime": N,
            "fastestLapSpeed": N, "statusId": status, **kw}


STATUSES = [
    (1, "Finished"), (2, "Collision"), (3, "Engine"), (4, "Disqualified"), (5, "+1 Lap"), (6, "Accident"),
]


def delivery(spark: SparkSession, drivers: list[dict], races: list[dict], results: list[dict],
             constructors: list[dict] | None = None, qualifying: list[dict] | None = None,
             statuses: list[tuple[int, str]] = STATUSES) -> RawTables:
    constructors = constructors or [
        {"constructorId": c, "constructorRef": f"team{c}", "name": f"Team {c}", "nationality": "Invented",
         "url": f"c{c}"}
        for c in sorted({r["constructorId"] for r in results} | {1})
    ]
    circuits = [{"circuitId": c, "circuitRef": f"circ{c}", "name": f"Circuit {c}", "location": "Nowhere",
                 "country": "Invented", "lat": 0.0, "lng": 0.0, "alt": "10", "url": f"k{c}"}
                for c in sorted({r["circuitId"] for r in races})]
    frames = {
        "drivers": frame(spark, "drivers", drivers),
        "races": frame(spark, "races", races),
        "results": frame(spark, "results", results),
        "constructors": frame(spark, "constructors", constructors),
        "circuits": frame(spark, "circuits", circuits),
        "status_codes": frame(spark, "status_codes", [{"statusId": i, "status": s} for i, s in statuses]),
        "qualifying": frame(spark, "qualifying", qualifying or []),
        "pit_stops": frame(spark, "pit_stops", []),
        "driver_careers": frame(spark, "driver_careers", []),
    }
    return RawTables.from_frames(spark, frames)
