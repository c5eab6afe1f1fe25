"""Every job with expected SQL returns the same rows and columns as that SQL run in DuckDB."""

import decimal
import math
import os

import duckdb
import pytest

from paddock import jobs
from paddock.plans.expected import available, expected_sql
from paddock.sources.raw import RAW_TABLES
from tests.conftest import data_root

NAMES = available()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small():
    folder = os.path.join(data_root(), "sf0.001")
    return folder, _duck(folder)


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root(), "odd")) else os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd delivery next to the test data")
    return folder, _duck(folder)


def _compare(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    got = df.collect()
    res = con.execute(expected_sql(name))
    assert df.columns == [d[0] for d in res.description]
    assert _rows(got) == _rows(res.fetchall())


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, fresh_store, small, name):
    _compare(spark, small[0], small[1], name)


ODD_NAMES = [
    "null_profile", "clean_raw_tables", "orphan_check", "sentinel_rows", "driver_career_enrichment",
    "load_dim_driver", "load_fact_race_results", "championship_progression", "feature_store",
    "constructor_reliability", "bi_view_extract", "grid_delta_distribution", "teammate_head_to_head",
    "pit_stop_summary", "row_counts", "qualifying_to_finish",
    "fastest_lap_records", "pit_stop_team_season", "qualifying_vs_race_pace",
]


def test_constraint_check_on_a_delivery_with_violations(spark, scratch):
    import tempfile
    from tests.builders import delivery, driver, race, result
    # A made-up delivery that breaks several load rules on purpose.
    drivers = [driver(1, "Ada", "Example", code="TOOLONGCODE!"), driver(2, "Bo", "\\N"),
               driver(2, "Bo", "Again"), driver(3, "X" * 101, "Y")]
    races = [race(1, 2023, 1), race(2, 2023, 2, circuit=999)]
    races[1]["name"] = "A very long sponsor title " * 7
    results = [result(1, 1, 1, 1, 1, points=12345.5), result(2, 1, 3, 1, 2, fastestLapSpeed="123456.5"),
               result(3, 2, 2, 2, 3), result(3, 2, 1, 1, 4)]
    raw = delivery(spark, drivers, races, results)
    folder = tempfile.mkdtemp(prefix="violations-", dir=scratch)
    for name in RAW_TABLES:
        raw[name].coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    got = jobs.constraint_check(spark, folder)
    con = _duck(folder)
    res = con.execute(expected_sql("constraint_check"))
    assert got.columns == [d[0] for d in res.description]
    got_rows, want = _rows(got.collect()), _rows(res.fetchall())
    assert got_rows == want
    rules = {(r[0], r[1], r[2]) for r in got_rows}
    assert {("dim_driver", "unique", "driver_id"), ("dim_driver", "length", "code"),
            ("dim_driver", "not_null", "surname"), ("dim_driver", "length", "forename"),
            ("dim_race", "length", "name"), ("fact_race_results", "unique", "result_id"),
            ("fact_race_results", "range", "points"), ("fact_race_results", "range", "fastest_lap_speed")} <= rules


@pytest.fixture(scope="module")
def empty(spark, scratch):
    import tempfile
    from paddock.sources.raw import RAW_SCHEMAS
    folder = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder, _duck(folder)


EMPTY_NAMES = ["bi_view_extract", "full_load", "feature_store", "results_stream_ingest", "kpi_totals",
               "grid_delta_distribution", "season_summary", "clean_raw_tables", "constraint_check"]
