"""Publishing: validation gates, all-or-nothing commits, repeatable loads, incremental merges."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import quality
from paddock.plans.incremental import incremental_load
from paddock.plans.warehouse import FACTS, TABLES, Warehouse
from paddock.sources.raw import RawTables
from paddock.sources.store import PublishError, Store
from tests.builders import delivery, driver, race, result
from tests.conftest import data_root


@pytest.fixture()
def stored(monkeypatch):
    """The tables that a job stores, by name, as they were before they were written."""
    tables, stage = {}, Store.stage
    monkeypatch.setattr(Store, "stage", lambda self, name, df, *args: stage(self, name, tables.setdefault(name, df), *args))
    return tables


def test_merged_facts_look_up_stored_dimensions(spark, fresh_store, stored):
    folder = os.path.join(data_root(), "sf0.001")
    incremental_load(RawTables(spark, folder), Store(spark))
    for name in FACTS:
        read = " ".join(stored[name].inputFiles())
        assert "/tables/dim_driver/" in read and "/tables/dim_race/" in read and "drivers.parquet" not in read


def test_the_extract_comes_together_by_year_before_small_lookups(spark, fresh_store, stored):
    extract = jobs.bi_view_extract(spark, os.path.join(data_root(), "sf0.001"))
    plan = stored["dashboard_extract"]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RebalancePartitions") == 1
    # Status and circuit are joined to the rows that lie together.
    assert plan[:plan.index("RebalancePartitions")].count("Join") == 2
    years = [name.split("/year=")[1].split("/")[0] for name in extract.inputFiles()]
    assert len(years) == len(set(years)) > 1


def test_full_load_is_repeatable(spark, fresh_store):
    folder = os.path.join(data_root(), "sf0.001")
    first = jobs.full_load(spark, folder).collect()
    store = Store(spark)
    before = {t: store.read(t).collect() for t in TABLES}
    second = jobs.full_load(spark, folder).collect()
    after = {t: store.read(t).collect() for t in TABLES}
    assert first == second
    assert {t: sorted(map(tuple, v)) for t, v in before.items()} == {t: sorted(map(tuple, v)) for t, v in after.items()}
    assert min(r["driver_key"] for r in after["dim_driver"]) == 1


def test_repeated_id_aborts_without_publishing(spark, fresh_store):
    good = delivery(spark, [driver(1, "Ada", "Example")], [race(1, 2023, 1)], [result(1, 1, 1, 1, 1)])
    store = Store(spark)
    store.publish(Warehouse.from_raw(good).tables(), lambda s: quality.constraint_check(s))
    published = store.current_versions()
    # Two made-up drivers share one id.
    bad = delivery(spark, [driver(1, "Ada", "Example"), driver(1, "Eve", "Other")], [race(1, 2023, 1)],
                   [result(1, 1, 1, 1, 1)])
    with pytest.raises(PublishError) as err:
        store.publish(Warehouse.from_raw(bad).tables(), lambda s: quality.constraint_check(s))
    assert {(v["table_name"], v["rule"]) for v in err.value.violations} >= {("dim_driver", "unique")}
    assert store.current_versions() == published


def test_constraint_rules_report_each_violation(spark):
    drivers = [driver(1, "Ada", "Example", code="TOOLONGCODE!"), driver(2, "Bo", "\\N")]
    raw = delivery(spark, drivers, [race(1, 2023, 1)], [result(1, 1, 1, 1, 1, points=12345.5)])
    wh = Warehouse.from_raw(raw)
    sources = wh.results().select("result_id", "points_source", "speed_source")
    found = quality.constraint_check(wh.tables(), range_sources=sources).collect()
    got = {(r["table_name"], r["rule"], r["column_name"]): r["violations"] for r in found}
    assert got == {
        ("dim_driver", "length", "code"): 1,
        ("dim_driver", "not_null", "surname"): 1,
        ("fact_race_results", "range", "points"): 1,
    }


def test_incremental_merge_keeps_keys(spark, fresh_store):
    store = Store(spark)
    first = delivery(spark, [driver(10, "Ada", "Example"), driver(20, "Bo", "Sample")], [race(1, 2023, 1)],
                     [result(1, 1, 10, 1, 1), result(2, 1, 20, 1, 2)])
    report = {r["table_name"]: r for r in incremental_load(first, store).collect()}
    assert report["dim_driver"]["inserted"] == 2
    keys = {r["driver_id"]: r["driver_key"] for r in store.read("dim_driver").collect()}
    # Driver 20 changes nationality, driver 5 is new (a lower id than the existing ones).
    second = delivery(spark, [driver(20, "Bo", "Sample", nationality="Changed"), driver(5, "Cy", "New")],
                      [race(1, 2023, 1)], [result(3, 1, 5, 1, 3)])
    report = {r["table_name"]: r for r in incremental_load(second, store).collect()}
    assert (report["dim_driver"]["inserted"], report["dim_driver"]["updated"], report["dim_driver"]["unchanged"]) == (1, 1, 0)
    merged = {r["driver_id"]: r for r in store.read("dim_driver").collect()}
    assert merged[10]["driver_key"] == keys[10] and merged[20]["driver_key"] == keys[20]
    assert merged[5]["driver_key"] == 3 and merged[20]["nationality"] == "Changed"
    facts = store.read("fact_race_results")
    assert facts.count() == 3
    assert facts.filter(F.col("result_id") == 3).first()["driver_key"] == 3
    again = {r["table_name"]: r for r in incremental_load(second, store).collect()}
    assert all(r["inserted"] == 0 and r["updated"] == 0 for r in again.values())


def test_incremental_into_empty_equals_full_load(spark, fresh_store):
    folder = os.path.join(data_root(), "sf0.001")
    report = {r["table_name"]: r["inserted"] for r in incremental_load(RawTables(spark, folder), Store(spark)).collect()}
    merged = {t: sorted(map(tuple, Store(spark).read(t).collect())) for t in TABLES}
    counts = {r["table_name"]: r["row_count"] for r in jobs.full_load(spark, folder).collect()}
    loaded = {t: sorted(map(tuple, Store(spark).read(t).collect())) for t in TABLES}
    assert report == counts
    assert merged == loaded


def test_loads_side_by_side_never_mix_versions(spark, fresh_store):
    def load(number):
        store = Store(spark)
        tables = {name: spark.range(number, number + 1).toDF("load") for name in ("left", "right")}
        return store.publish(tables)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(load, range(12)))
    store = Store(spark)
    assert len(store._commit_names()) == 12
    assert store.read("left").collect() == store.read("right").collect()


def test_the_last_commit_counts_not_the_last_start(spark, fresh_store):
    store = Store(spark)
    early, late = "1-early", "2-late"
    for version in (early, late):
        store.stage("t", spark.createDataFrame([(version,)], "v string"), version)
    store.commit({"t": late})
    store.commit({"t": early})
    assert store.read("t").first()["v"] == early


def test_single_loads_leave_merged_keys_alone(spark, fresh_store, scratch):
    store = Store(spark)
    teams = [race(1, 2023, 1)]
    incremental_load(delivery(spark, [driver(20, "Bo", "Sample")], teams, [result(1, 1, 20, 1, 1)]), store)
    incremental_load(delivery(spark, [driver(5, "Cy", "New")], teams, [result(2, 1, 5, 1, 2)]), store)
    jobs.load_dim_driver(spark, os.path.join(data_root(), "sf0.001"))
    named = store.read("fact_race_results").join(store.read("dim_driver"), "driver_key")
    assert {(r["result_id"], r["driver_id"]) for r in named.collect()} == {(1, 20), (2, 5)}


def test_merge_rejects_points_that_do_not_fit(spark, fresh_store):
    bad = delivery(spark, [driver(1, "Ada", "Example")], [race(1, 2023, 1)], [result(1, 1, 1, 1, 1, points=12345.5)])
    with pytest.raises(PublishError) as err:
        incremental_load(bad, Store(spark))
    assert [(v["rule"], v["column_name"]) for v in err.value.violations] == [("range", "points")]


def test_range_rule_counts_each_row_of_a_repeated_id_once(spark):
    twice = [result(1, 1, 1, 1, 1, points=12345.5)] * 2
    wh = Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], [race(1, 2023, 1)], twice))
    found = quality.constraint_check(wh.tables(), wh.results().select("result_id", "points_source", "speed_source"))
    assert found.filter("rule = 'range'").first()["violations"] == 2


def test_dashboard_view_follows_later_loads(spark, fresh_store):
    folder = os.path.join(data_root(), "sf0.001")
    extract = jobs.bi_view_extract(spark, folder)
    jobs.full_load(spark, folder)
    view = spark.table(jobs.DASHBOARD_VIEW)
    assert any("dim_driver" in path for path in view.inputFiles())
    assert view.exceptAll(extract.select(view.columns)).isEmpty() and view.count() == extract.count()
