"""Title odds against full enumeration, and podium chances that never look ahead."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from paddock.plans.forecast import podium_forecast
from paddock.plans.odds import championship_odds
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import RAW_TABLES, RawTables
from tests.builders import delivery, driver, race, result
from tests.conftest import data_root

#: Made-up points of four drivers in three races held; the last one missed a race.
HELD = [{1: 10, 2: 6, 3: 4, 4: 1}, {1: 0, 2: 6, 3: 10}, {1: 4, 2: 6, 3: 0, 4: 10}]


def season(spark, races_left):
    rows = [result(10 * r + d, r, d, d, d, points=float(p)) for r, points in enumerate(HELD, 1) for d, p in points.items()]
    rows += [result(900, 4, 1, 1, 1, points=500.0)] if races_left else []  # results after the round do not count
    races = [race(r, 2024, r) for r in range(1, 4 + races_left)]
    return Warehouse.from_raw(delivery(spark, [driver(i, "A", f"S{i}") for i in range(1, 5)], races, rows))


@pytest.mark.parametrize("races_left", [0, 1, 4])
def test_title_odds_equal_full_enumeration(spark, races_left):
    exact = dict.fromkeys(range(1, 5), 0.0)
    futures = list(itertools.product(HELD, repeat=races_left))
    for future in futures:
        totals = {d: sum(race.get(d, 0) for race in [*HELD, *future]) for d in exact}
        best = [d for d, total in totals.items() if total == max(totals.values())]
        for d in best:
            exact[d] += 1 / len(best) / len(futures)
    rows = championship_odds(season(spark, races_left), 2024, 3).collect()
    got = {r["driver_key"]: r["title_probability"] for r in rows}
    assert got == pytest.approx(exact, abs=0.02 if races_left else 1e-12)
    assert sum(got.values()) == pytest.approx(1, abs=1e-9)
    assert {r["driver_key"]: (float(r["points_so_far"]), r["races_left"]) for r in rows} == {
        d: (sum(race.get(d, 0) for race in HELD), races_left) for d in exact}


@pytest.fixture(scope="module")
def given(spark):
    return RawTables(spark, os.path.join(data_root(), "sf0.01"))


def test_podium_chances_beat_the_constant_guess(spark, given):
    wh = Warehouse.from_raw(given)
    outcome = wh.results().select("result_id", "year", (F.col("position_order") <= 3).cast("int").alias("podium"))
    rows = podium_forecast(wh).join(outcome, "result_id").collect()
    share = outcome.where("year < 2024").agg(F.avg("podium")).first()[0]

    def loss(chance):
        return -sum(math.log(chance(r) if r["podium"] else 1 - chance(r)) for r in rows) / len(rows)

    assert loss(lambda r: r["podium_probability"]) <= 0.6 * loss(lambda r: share)


def test_podium_chances_never_look_ahead(spark, given):
    changed = given["races"].where("year = 2024").orderBy("date", "raceId").collect()[30]
    on_day = F.col("raceId") == changed["raceId"]
    turned = given["results"].withColumn("positionOrder", F.when(on_day, 30 - F.col("positionOrder")).otherwise(F.col("positionOrder"))) \
        .withColumn("points", F.when(on_day, 7.0).otherwise(F.col("points")))
    other = RawTables.from_frames(spark, {name: given[name] for name in RAW_TABLES} | {"results": turned})
    dates = given["races"].select("raceId", F.to_date("date").alias("day"))
    races = given["results"].join(dates, "raceId").select(F.col("resultId").alias("result_id"), "day")
    one, two = (podium_forecast(Warehouse.from_raw(raw)).select("result_id", F.col("podium_probability").alias(name))
                for raw, name in ((given, "one"), (other, "two")))
    rows = one.join(two, "result_id").join(races, "result_id").collect()
    day = races.where(F.col("result_id") == one.first()["result_id"]).first()["day"].replace(
        *map(int, changed["date"].split("-")))
    assert all(r["one"] == r["two"] for r in rows if r["day"] <= day)
    assert any(r["one"] != r["two"] for r in rows if r["day"] > day)


def test_a_first_season_gets_the_share_of_its_field(spark):
    raw = delivery(spark, [driver(i, "A", f"S{i}") for i in range(1, 7)], [race(1, 2024, 1)], [result(i, 1, i, i, i) for i in range(1, 7)])
    assert {r["podium_probability"] for r in podium_forecast(Warehouse.from_raw(raw)).collect()} == {0.5}
