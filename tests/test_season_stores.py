"""Stored season summaries and features: right for every range, and rebuilt only where needed."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans.feature_update import read_features, update_features
from paddock.plans.features import feature_store
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import RAW_TABLES, RawTables
from paddock.sources.store import Store
from tests.builders import delivery, driver, race, result
from tests.conftest import data_root


@pytest.fixture(scope="module")
def given(spark):
    return RawTables(spark, os.path.join(data_root(), "sf0.01"))


def without_year(raw, year):
    late = raw["races"].where(F.col("year") == year).select("raceId")
    rest = raw["results"].join(late, "raceId", "left_anti").select(raw["results"].columns)
    return Warehouse.from_raw(RawTables.from_frames(raw.spark, {name: raw[name] for name in RAW_TABLES} | {"results": rest}))


def test_only_changed_seasons_are_rebuilt(spark, fresh_store, given):
    store, wh = Store(spark), Warehouse.from_raw(given)
    update_features(without_year(given, 2024), store)
    files = {r[0] for r in spark.read.parquet(f"{store.root}/season_features").select("_metadata.file_path").distinct().collect()}
    report = {(r["series_id"], r["year"]): r for r in update_features(wh, store).collect()}
    assert {year for (_, year), r in report.items() if r["rebuilt"]} == {2024}
    assert all((r["rows_before"] == 0 and r["rows_after"] > 0) if r["rebuilt"] else r["rows_before"] == r["rows_after"] for r in report.values())
    kept = {r[0] for r in spark.read.parquet(f"{store.root}/season_features").select("_metadata.file_path").distinct().collect()}
    assert files < kept

    whole, stored = feature_store(wh), read_features(store)
    assert stored.schema.simpleString() == whole.schema.simpleString()
    assert stored.count() == whole.count() and stored.exceptAll(whole).isEmpty()
    again = update_features(wh, store).collect()
    assert not any(r["rebuilt"] for r in again)

    # A late correction of one old result rebuilds its season, and a season without results goes.
    old = given["races"].where("year = 1990").orderBy("raceId").first()["raceId"]
    gone = given["races"].where("year = 2024").select("raceId")
    corrected = given["results"].withColumn("grid", F.when(F.col("raceId") == old, 3).otherwise(F.col("grid"))).join(gone, "raceId", "left_anti")
    frames = {name: given[name] for name in RAW_TABLES} | {"results": corrected.select(given["results"].columns)}
    report = update_features(Warehouse.from_raw(RawTables.from_frames(spark, frames)), store).collect()
    assert {r["year"] for r in report if r["rebuilt"]} == {1990, 2024}
    assert all(r["rows_after"] == 0 and r["rows_before"] > 0 for r in report if r["year"] == 2024)
    assert read_features(store).where("year = 2024").isEmpty()


def test_series_share_the_folder_of_a_year(spark, fresh_store):
    def given(grid):
        races = [race(1, 2023, 1), race(2, 2023, 1, series=2), race(3, 2023, 1, series=3)]
        results = [result(i, i, 1, 1, 1, grid=grid if i == 2 else 1) for i in (1, 2, 3)]
        return Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races, results))

    store = Store(spark)
    update_features(given(4), store)
    (version,) = os.listdir(f"{store.root}/season_features")
    assert [name for name in os.listdir(f"{store.root}/season_features/{version}") if "=" in name] == ["season=year_2023"]
    report = {r["series_id"]: r["rebuilt"] for r in update_features(given(7), store).collect()}
    assert report == {1: False, 2: True, 3: False}
    assert sorted((r["result_id"], r["grid"]) for r in read_features(store).collect()) == [(1, 1), (2, 7), (3, 1)]
