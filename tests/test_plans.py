"""Plan shape: no Python in the analytical hot path, no cartesian products, pruned scans."""

import contextlib
import io
import os
import re

import pytest

from paddock import jobs
from paddock.operators import graph
from paddock.plans import dashboards, features, forecast, quality
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import RawTables
from paddock.sources.rounds import Rounds
from tests.conftest import data_root

ANALYTICAL = [
    "championship_progression", "constructor_reliability", "overtaking_rank", "teammate_head_to_head",
    "season_summary", "driver_season_scorecard", "teammate_delta_mean", "latest_per_group", "kpi_totals",
    "grid_delta_distribution", "points_gap", "dnfs_by_driver", "top_n_members", "results_base",
]


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", ANALYTICAL)
def test_plan_stays_in_the_jvm(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_the_feature_table_reads_results_once(spark):
    """Teammates are compared within the rows of a race, not by joining the results with themselves."""
    warehouse = Warehouse.of_delivery(RawTables(spark, os.path.join(data_root(), "sf0.001")))
    plan = plan_text(features.feature_store(warehouse))
    assert sum("ReadSchema" in line and "positionOrder" in line for line in plan.splitlines()) == 1


@pytest.mark.parametrize("name", ["qualifying_to_finish", "qualifying_vs_race_pace"])
def test_entries_are_brought_together_before_they_are_reduced(spark, name):
    """A driver has one entry in nearly every race, so a task that reduces what it scans would hold all of it."""
    lines = plan_text(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")), "simple").splitlines()
    reduced = [above for above, line in zip(lines, lines[1:]) if "partial_min" in line]
    assert reduced and not any("Exchange" in above for above in reduced)


def test_results_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.kpi_totals(spark, os.path.join(data_root(), "sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line and "positionOrder" in line]
    assert schemas, "no results scan found"
    for line in schemas:
        assert "fastestLapSpeed" not in line and "number" not in line


def test_facts_are_not_read_when_all_source_values_fit(spark):
    warehouse = Warehouse.of_delivery(RawTables(spark, os.path.join(data_root(), "sf0.001")))
    sources = warehouse.results().select("result_id", "points_source", "speed_source")
    assert "Scan parquet" not in plan_text(quality.range_violations(warehouse.fact_race_results(), sources))


def test_the_whole_view_looks_up_driver_and_team_together(spark):
    warehouse = Warehouse.of_delivery(RawTables(spark, os.path.join(data_root(), "sf0.001")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole, view = dashboards.bi_view(warehouse, whole=True), dashboards.bi_view(warehouse)
        assert re.search(r"hashpartitioning\(driver_id#\d+L, constructor_id#\d+L", plan_text(whole, "simple"))
        assert whole.count() == view.count() and whole.exceptAll(view).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_the_forecast_reads_results_once(spark):
    warehouse = Warehouse.of_delivery(RawTables(spark, os.path.join(data_root(), "sf0.001")))
    plan = plan_text(forecast.entries_of(features.results_base(warehouse, by_race=True)))
    assert sum("ReadSchema" in line and "positionOrder" in line for line in plan.splitlines()) == 1


def test_rounds_over_links_broadcast_nothing(spark):
    plans = []

    class Watched(Rounds):
        def keep(self, name, df):
            plans.append(plan_text(df, "simple"))
            return super().keep(name, df)

    links = spark.createDataFrame([(1, 2), (2, 3), (4, 5)], "a int, b int")
    found = {tuple(r) for r in graph.groups(links, Watched(spark)).collect()}
    starts = spark.createDataFrame([(1,)], "node int")
    steps = {tuple(r) for r in graph.steps_from(graph.both_ways(links), starts, Watched(spark)).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)} and steps == {(1, 0, None), (2, 1, 1), (3, 2, 2)}
    assert plans and not any("Broadcast" in plan for plan in plans)
