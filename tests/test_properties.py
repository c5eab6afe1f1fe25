"""Property tests on random made-up seasons: a brute-force model of the feature store."""

from collections import defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paddock.plans import features
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import RawTables
from tests.builders import STATUSES, delivery, driver, race, result

POINTS = {1: 25.0, 2: 18.0, 3: 15.0, 4: 12.0, 5: 10.0}
FINISHED_IDS = {1, 5}  # "Finished" and "+1 Lap" in the builder's status list


@st.composite
def seasons(draw):
    n_races = draw(st.integers(1, 6))
    races, results, rid = [], [], 1
    for r in range(1, n_races + 1):
        series = draw(st.sampled_from([1, 2]))
        races.append(race(r, 2023, r, series=series))
        entrants = draw(st.lists(st.integers(1, 5), min_size=1, max_size=5, unique=True))
        order = draw(st.permutations(list(range(1, len(entrants) + 1))))
        for d, pos in zip(entrants, order):
            team = draw(st.integers(1, 2))
            grid = draw(st.integers(0, 6))
            status = draw(st.sampled_from([s for s, _ in STATUSES]))
            results.append(result(rid, r, d, team, pos, grid=grid, points=POINTS.get(pos, 0.0), status=status))
            rid += 1
    return races, results


def brute_force(races, results):
    race_of = {r["raceId"]: r for r in races}
    season = defaultdict(list)
    for x in results:
        rc = race_of[x["raceId"]]
        season[(x["driverId"], rc["seriesId"], rc["year"])].append(x)
    rows = {}
    for items in season.values():
        items.sort(key=lambda x: (race_of[x["raceId"]]["date"], x["resultId"]))
        finishes, deltas = 0, []
        for i, x in enumerate(items):
            window = [y["points"] for y in items[max(0, i - 4): i + 1]]
            finished = 1 if x["statusId"] in FINISHED_IDS else 0
            finishes += finished
            delta = x["grid"] - x["positionOrder"]
            if x["grid"] > 0:
                deltas.append(delta)
            running = float(np.mean(deltas)) if x["grid"] > 0 else None
            rate = float(np.rint(finishes / (i + 1) * 100 * 10) / 10)
            rows[x["resultId"]] = (sum(window) / len(window), finished, i + 1, finishes, rate, delta, running)
    out = []
    for x in results:
        same_driver = [y for y in results if y["raceId"] == x["raceId"] and y["driverId"] == x["driverId"]]
        matches = [m["positionOrder"] - s["positionOrder"] for s in same_driver for m in results
                   if m["raceId"] == s["raceId"] and m["constructorId"] == s["constructorId"]
                   and m["driverId"] != s["driverId"]]
        for d in matches or [None]:
            out.append((x["resultId"],) + rows[x["resultId"]] + (d,))
    return sorted(out, key=repr)


COLUMNS = ["result_id", "rolling_form_index", "is_finished", "races_so_far", "finishes_so_far", "reliability_rate",
           "grid_delta", "grid_delta_running_avg", "teammate_finish_delta"]


def spark_rows(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seasons())
def test_feature_store_matches_brute_force_and_ignores_partitioning(spark, season):
    races, results = season
    drivers = [driver(i, f"F{i}", f"S{i}") for i in range(1, 6)]
    raw = delivery(spark, drivers, races, results)
    expected = brute_force(races, results)
    got = spark_rows(features.feature_store(Warehouse.from_raw(raw)))
    assert got == expected
    shuffled = RawTables.from_frames(spark, {
        name: raw[name].repartition(3) for name in ("drivers", "races", "results", "constructors", "circuits",
                                                     "status_codes", "qualifying", "pit_stops", "driver_careers")
    })
    assert spark_rows(features.feature_store(Warehouse.from_raw(shuffled))) == expected
