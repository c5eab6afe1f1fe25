"""Season features, teammate pairs and the season metrics on small made-up seasons."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.plans import analytics, dashboards, features
from paddock.plans.warehouse import Warehouse
from tests.builders import delivery, driver, race, result


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def form_rows(spark, rows):
    """Rows of (series, year, day of June, result id, points) for one driver."""
    data = [(1, s, y, dt.date(y, 6, d), i, p) for s, y, d, i, p in rows]
    kinds = "driver_key int, series_id long, year int, race_date date, result_id long, points double"
    return spark.createDataFrame(data, kinds)


def test_form_window_is_capped_and_skips_missing_points(spark):
    base = form_rows(spark, [(7, 1999, 2, 1, 6.0), (7, 1999, 9, 2, None), (7, 1999, 16, 3, 3.0), (7, 1999, 23, 4, 0.5)])
    got = features.add_rolling_form(base, 2).orderBy("race_date")
    assert rows(got, "rolling_form_index") == [(6.0,), (6.0,), (3.0,), (1.75,)]


def test_form_is_kept_apart_by_series_and_breaks_date_ties_by_result(spark):
    base = form_rows(spark, [(7, 1999, 2, 12, 4.0), (8, 1999, 2, 13, 9.0), (7, 1999, 2, 11, 1.0), (8, 1999, 5, 14, 0.0)])
    got = {r["result_id"]: r["rolling_form_index"] for r in features.add_rolling_form(base, 3).collect()}
    assert got == {11: 1.0, 12: 2.5, 13: 9.0, 14: 4.5}


def season_of_one_driver(spark, grid_finish):
    races = [race(i, 2023, i) for i in range(1, len(grid_finish) + 1)]
    res = [result(i, i, 1, 1, order=f, grid=g, points=0.0) for i, (g, f) in enumerate(grid_finish, start=1)]
    return Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races, res))


def test_grid_zero_treatments(spark):
    wh = season_of_one_driver(spark, [(5, 3), (0, 10), (4, 8)])
    got = features.grid_delta_running_avg(wh).orderBy("result_id")
    assert rows(got, "grid_delta", "grid_delta_running_avg") == [(2, 2.0), (-10, None), (-4, -1.0)]
    view = dashboards.bi_view(wh).orderBy("result_id")
    assert [r[0] for r in view.select("grid_delta").collect()] == [2, None, -4]
    gained = dashboards.dashboard_avg_position_gained(view)
    assert gained.first()["avg_position_gained"] == pytest.approx(-4.0)


def test_minimum_races_and_exact_mean(spark):
    # Eight starts with a total gain of -1 give -0.13.
    pairs = [(2, 3)] + [(5, 5)] * 7
    wh = season_of_one_driver(spark, pairs)
    got = analytics.avg_positions_gained(wh, 2023, 5).first()
    assert (got["races_completed"], str(got["avg_positions_gained"])) == (8, "-0.13")
    assert analytics.avg_positions_gained(wh, 2023, 9).count() == 0


def test_reliability_rounding_modes(spark):
    # One finish in sixteen entries: 6.3 % in the SQL-style report, 6.2 in the feature.
    races = [race(i, 2023, i) for i in range(1, 17)]
    res = [result(i, i, 1, 1, order=1, status=1 if i == 1 else 3) for i in range(1, 17)]
    wh = Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races, res))
    report = analytics.constructor_reliability(wh, 2023).first()
    assert str(report["finish_rate_pct"]) == "6.3"
    assert str(report["mechanical_failure_rate_pct"]) == "93.8"
    last = features.latest_per_group(wh).first()
    assert (last["races_so_far"], last["finishes_so_far"], last["reliability_rate"]) == (16, 1, 6.2)


def test_status_schemes_differ(spark):
    races = [race(1, 2023, 1)]
    res = [result(1, 1, 1, 1, 1, status=1), result(2, 1, 2, 1, 2, status=2), result(3, 1, 3, 1, 3, status=3),
           result(4, 1, 4, 1, 4, status=4)]
    drivers = [driver(i, f"F{i}", f"S{i}") for i in range(1, 5)]
    wh = Warehouse.from_raw(delivery(spark, drivers, races, res))
    a5 = analytics.constructor_reliability(wh, 2023).first()
    assert (str(a5["mechanical_failure_rate_pct"]), str(a5["finish_rate_pct"])) == ("25.0", "25.0")
    view = dashboards.bi_view(wh)
    assert dashboards.failure_rate_heatmap(view, 2023, 2023).first()["failure_rate"] == 0.5
    assert dashboards.constructor_finish_rate(view, 2023, 2023).first()["finish_rate"] == 0.5


def team_race(spark):
    # One race: team 1 finishes 1, 2, 3; team 2 has a lone entrant.
    races = [race(1, 2023, 1)]
    res = [result(1, 1, 1, 1, 1), result(2, 1, 2, 1, 2), result(3, 1, 3, 1, 3), result(4, 1, 4, 2, 4)]
    drivers = [driver(i, f"F{i}", f"S{i}") for i in range(1, 5)]
    return Warehouse.from_raw(delivery(spark, drivers, races, res))


def test_teammate_pair_counts(spark):
    wh = team_race(spark)
    assert analytics.teammate_pairs(wh).count() == 3
    deltas = features.teammate_delta(wh)
    assert deltas.count() == 6
    per_team = deltas.groupBy("race_key").agg(F.sum("teammate_finish_delta").alias("s")).first()
    assert per_team["s"] == 0
    store = features.feature_store(wh)
    assert store.count() == 7
    lone = store.filter(F.col("driver_key") == 4).collect()
    assert len(lone) == 1 and lone[0]["teammate_finish_delta"] is None


def test_teammate_mean_matches_pairs(spark):
    wh = team_race(spark)
    mean = {r["result_id"]: (r["teammate_count"], r["teammate_finish_delta_mean"])
            for r in features.teammate_delta_mean(wh).collect()}
    pairs = features.teammate_delta(wh).groupBy("result_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("teammate_finish_delta").alias("m")).collect()
    brute = {r["result_id"]: (r["n"], r["m"]) for r in pairs}
    assert mean[4] == (0, None)
    assert {k: v for k, v in mean.items() if k != 4} == brute


def test_shared_round_totals_and_ranks(spark):
    # One driver twice in round 1 with 3 and 4 points shares a total of 7.
    races = [race(1, 2023, 1)]
    res = [result(1, 1, 1, 1, 1, points=3.0), result(2, 1, 1, 1, 2, points=4.0)]
    wh = Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races, res))
    totals = [float(r[0]) for r in analytics.cumulative_points(wh).select("cumulative_points").collect()]
    assert totals == [7.0, 7.0]


def test_rank_gaps_and_dense_ranks(spark):
    races = [race(1, 2023, 1)]
    pts = [25.0, 18.0, 18.0, 10.0]
    res = [result(i, 1, i, i, i, grid=i + 5, points=p) for i, p in enumerate(pts, start=1)]
    drivers = [driver(i, f"F{i}", f"S{i}") for i in range(1, 5)]
    wh = Warehouse.from_raw(delivery(spark, drivers, races, res))
    ranks = [r[0] for r in analytics.championship_progression(wh, 2023).select("championship_rank_after_race").collect()]
    assert ranks == [1, 2, 2, 4]
    gained = analytics.overtaking_rank(wh, 2023, 1).orderBy("driver_key")
    assert [r[0] for r in gained.select("overtaking_rank").collect()] == [1, 1, 1, 1]


def test_top_n_scope(spark):
    # A scores 100 then 10; B scores 0 then 50: B leads season two, A leads all time.
    races = [race(1, 2023, 1), race(2, 2024, 1)]
    res = [result(1, 1, 1, 1, 1, points=100.0), result(2, 1, 2, 2, 2, points=0.0),
           result(3, 2, 1, 1, 2, points=10.0), result(4, 2, 2, 2, 1, points=50.0)]
    drivers = [driver(1, "Anna", "A"), driver(2, "Bea", "B")]
    view = dashboards.bi_view(Warehouse.from_raw(delivery(spark, drivers, races, res)))
    assert dashboards.season_leader(view, 2024).first()["driver_name"] == "Bea B"
    other = dashboards.season_leader_all_time_scope(view, 2024, 1).first()
    assert (other["driver_name"], other["all_time_points"], other["year_points"]) == ("Anna A", 110.0, 10.0)


def test_unknown_keys(spark):
    # An unknown driver drops the row; an unknown status keeps it out of the base but in the points.
    races = [race(1, 2023, 1)]
    res = [result(1, 1, 1, 1, 1, points=25.0), result(2, 1, 99, 1, 2), result(3, 1, 2, 1, 3, points=15.0, status=999)]
    drivers = [driver(1, "Ada", "Example"), driver(2, "Bo", "Sample")]
    wh = Warehouse.from_raw(delivery(spark, drivers, races, res))
    assert wh.fact_race_results().count() == 2
    assert wh.fact_race_results().filter(F.col("status_key").isNull()).count() == 1
    assert analytics.championship_progression(wh, 2023).count() == 2
    assert features.results_base(wh).count() == 1
    assert dashboards.bi_view(wh).count() == 1
    assert analytics.constructor_reliability(wh, 2023).first()["total_entries"] == 1


def test_later_races_never_change_earlier_features(spark):
    races = [race(i, 2023, i) for i in range(1, 6)]
    res = [result(i, i, 1, 1, order=(i % 3) + 1, grid=i % 4, points=float(i)) for i in range(1, 6)]
    full = features.feature_store(Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races, res)))
    cut = features.feature_store(Warehouse.from_raw(delivery(spark, [driver(1, "Ada", "Example")], races[:3], res[:3])))
    first_three = full.filter(F.col("round") <= 3).orderBy("result_id").collect()
    assert first_three == cut.orderBy("result_id").collect()


def test_failure_rate_matrix_leaves_absent_pairs_empty(spark):
    races = [race(1, 2022, 1), race(2, 2023, 1)]
    res = [result(1, 1, 1, 1, 1, status=3), result(2, 1, 2, 1, 2, status=1), result(3, 2, 3, 2, 1, status=1)]
    drivers = [driver(i, f"F{i}", f"S{i}") for i in range(1, 4)]
    view = dashboards.bi_view(Warehouse.from_raw(delivery(spark, drivers, races, res)))
    matrix = dashboards.failure_rate_matrix(dashboards.failure_rate_heatmap(view, 2022, 2023), [2022, 2023])
    got = {r["constructor_name"]: (r["2022"], r["2023"]) for r in matrix.collect()}
    assert got == {"Team 1": (0.5, None), "Team 2": (None, 0.0)}
