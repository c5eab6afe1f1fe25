"""Composite jobs: the stored-SQL suite agrees with the DataFrame jobs; runs resume after a stop."""

import os
import tempfile

import pytest

from paddock import jobs
from paddock.plans.refresh import RunLog, run_steps, unfinished_run
from paddock.sources.store import Store, output_root
from tests.conftest import data_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_run_resumes_at_the_first_unfinished_step(spark, scratch):
    run_dir = tempfile.mkdtemp(prefix="steps-", dir=scratch)
    calls = []

    def step(name, fail=False):
        def action():
            calls.append(name)
            if fail:
                raise RuntimeError(f"{name} stopped")
        return action

    with pytest.raises(RuntimeError):
        run_steps(spark, run_dir, [("a", step("a")), ("b", step("b", fail=True)), ("c", step("c"))])
    status = run_steps(spark, run_dir, [("a", step("a")), ("b", step("b")), ("c", step("c"))])
    assert calls == ["a", "b", "b", "c"]
    assert [tuple(r) for r in status.collect()] == [("a", "skipped"), ("b", "done"), ("c", "done")]


def test_dashboard_tiles_equal_the_single_queries(spark, fresh_store):
    folder = os.path.join(data_root(), "sf0.001")
    tiles = {r["tile"]: r["row_count"] for r in jobs.dashboard_refresh(spark, folder).collect()}
    published = Store(spark, output_root(spark) + "/dashboards")
    assert {"grid_vs_finish", "fixed_max_winner"} <= set(tiles)
    for name in ("driver_standings", "kpi_totals", "dnfs_by_team", "constructor_finish_rate", "season_leader",
                 "grid_delta_distribution", "grid_vs_finish"):
        tile = published.read(name)
        single = getattr(jobs, name)(spark, folder)
        assert tiles[name] == tile.count()
        assert tile.columns == single.columns and _rows(tile) == _rows(single), name


def test_end_to_end_run_resumes_from_its_log(spark, fresh_store):
    folder = os.path.join(data_root(), "sf0.001")
    first = [tuple(r) for r in jobs.end_to_end_refresh(spark, folder, run_id="example-run").collect()]
    again = [tuple(r) for r in jobs.end_to_end_refresh(spark, folder, run_id="example-run").collect()]
    steps = ["manifest", "clean", "full_load", "feature_store", "extract", "csv"]
    assert first == [(s, "done") for s in steps]
    assert again == [(s, "skipped") for s in steps]
    fact = Store(spark).read("fact_race_results")
    assert fact.count() == jobs.load_fact_race_results(spark, folder).count()


def test_a_stopped_run_is_found_again(spark, scratch):
    runs = tempfile.mkdtemp(prefix="runs-", dir=scratch)
    first = unfinished_run(spark, runs, "/deliveries/a", "last")
    RunLog(spark, f"{runs}/{first}").mark("first")
    assert unfinished_run(spark, runs, "/deliveries/a", "last") == first
    assert unfinished_run(spark, runs, "/deliveries/b", "last") != first
    RunLog(spark, f"{runs}/{first}").mark("last")
    second = unfinished_run(spark, runs, "/deliveries/a", "last")
    assert second != first
    RunLog(spark, f"{runs}/{second}").mark("first")
    assert unfinished_run(spark, runs, "/deliveries/a", "last") == second
