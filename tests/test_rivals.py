"""Ratings against teammates, chains of teammates and streaks, on small invented seasons."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paddock.operators.graph import groups
from paddock.plans import analytics, streaks
from paddock.plans.ratings import driver_ratings
from paddock.plans.teammates import teammate_links
from paddock.plans.warehouse import Warehouse
from paddock.sources.rounds import Rounds
from tests.builders import delivery, driver, race, result


def seasons(spark, rng, drivers=24, races=40, flip=False):
    """Drivers of two series in cars of two or three; neighbours in number are teammates most often."""
    rows, number = [], 0
    for r in range(races):
        order = list(range(1, 9))
        rng.shuffle(order)
        first = 12 * (r % 2)
        cars = rng.sample(range(first + 1, first + 13), 7) + ([first - 1] if r % 10 == 1 else [])
        for car, place in zip(sorted(cars), order):
            number += 1
            rows.append(result(number, r + 1, car, 1 + car // 3, 9 - place if flip else place, points=float(9 - place)))
    return delivery(spark, [driver(i, f"F{i}", "Same" if i < 3 else f"S{i}") for i in range(1, drivers + 1)],
                    [race(r + 1, 2000 + r // 10, r % 10 + 1, series=1 + r % 2) for r in range(races)], rows)


def exact_strengths(pairs):
    """Newton's method over all drivers at once; `pairs` counts (winner, loser)."""
    keys = sorted({k for pair in pairs for k in pair})
    place, r = {k: i for i, k in enumerate(keys)}, np.zeros(len(keys))
    for _ in range(50):
        slope, curve = r.copy(), np.eye(len(keys))
        for (w, l), n in pairs.items():
            w, l = place[w], place[l]
            p = 1 / (1 + np.exp(r[w] - r[l]))
            slope[w] -= n * p
            slope[l] += n * p
            for a, b, sign in ((w, w, 1), (l, l, 1), (w, l, -1), (l, w, -1)):
                curve[a, b] += sign * n * p * (1 - p)
        r -= np.linalg.solve(curve, slope)
    return dict(zip(keys, np.exp(r)))


@pytest.mark.parametrize("block_drivers", [1000, 4])
def test_strengths_equal_an_exact_fit(spark, block_drivers):
    wh = Warehouse.from_raw(seasons(spark, random.Random(3)))
    pairs = Counter()
    for p in analytics.teammate_pairs(wh).collect():
        if p["position_a"] != p["position_b"]:
            ahead = p["position_a"] < p["position_b"]
            pairs[(p["driver_a_key"], p["driver_b_key"])[:: 1 if ahead else -1]] += 1
    exact = exact_strengths(pairs)
    rows = {r["driver_key"]: r for r in driver_ratings(wh, block_drivers).collect()}
    assert rows.keys() == exact.keys() and len(rows) > 15
    for key, row in rows.items():
        assert row["strength"] == pytest.approx(exact[key], rel=0.01)
        assert row["wins"] == sum(n for (w, _), n in pairs.items() if w == key)
        assert row["comparisons"] == sum(n for pair, n in pairs.items() if key in pair)


def test_swapped_places_give_reciprocal_strengths(spark):
    one, other = ({r["driver_key"]: r["strength"] for r in driver_ratings(Warehouse.from_raw(
        seasons(spark, random.Random(5), flip=flip))).collect()} for flip in (False, True))
    assert one.keys() == other.keys()
    assert all(one[k] * other[k] == pytest.approx(1, rel=0.02) for k in one)


def plain_links(pairs, chosen=None):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    rows, left = {}, set(near)
    while left:
        group, queue = set(), [next(iter(left))]
        while queue:
            node = queue.pop()
            if node not in group:
                group.add(node)
                queue += near[node]
        hub = chosen if chosen in group else min(group, key=lambda n: (-len(near[n]), n))
        steps, edge = {hub: 0}, [hub]
        while edge:
            edge = sorted({b for a in edge for b in near[a]} - steps.keys())
            steps |= {b: 1 + min(steps[a] for a in near[b] if a in steps) for b in edge}
        for node in group:
            before = [a for a in near[node] if steps[a] == steps[node] - 1]
            rows[node] = (hub, len(group), steps[node], min(before, default=None))
        left -= group
    return rows


def test_teammate_chains_equal_a_plain_search(spark):
    # A chain of 14 teammates, a triangle, and a lone driver.
    cars = [(i, i + 1) for i in range(1, 14)] + [(20, 21), (21, 22), (20, 22), (3, 16)]
    rows = [row for n, (a, b) in enumerate(cars) for row in (result(2 * n, n + 1, a, n + 1, 1), result(2 * n + 1, n + 1, b, n + 1, 2))]
    rows.append(result(900, 1, 23, 99, 3))
    raw = delivery(spark, [driver(i, f"F{i}", f"S{i}") for i in range(1, 24)], [race(n + 1, 2001, n + 1) for n in range(len(cars))], rows)
    wh = Warehouse.from_raw(raw)
    pairs = [(r["driver_a_key"], r["driver_b_key"]) for r in analytics.teammate_pairs(wh).collect()]
    for chosen in (None, 13):
        got = {r["driver_key"]: tuple(r)[3:] for r in teammate_links(wh, chosen).collect()}
        assert got == plain_links(pairs, chosen)


def test_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(40, 30), (7, 7)], "a long, b long")
    got = {r["node"]: r["group"] for r in groups(links, Rounds(spark)).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {30: 30, 40: 30}


def test_streaks_within_a_season(spark):
    places = [1, 1, 2, 1, 1, 1, 9, 1]  # over two seasons of four races each
    raw = delivery(spark, [driver(1, "A", "B")], [race(i + 1, 2001 + i // 4, i % 4 + 1) for i in range(8)],
                   [result(i + 1, i + 1, 1, 1, place, points=0.0, status=3 if place == 9 else 1) for i, place in enumerate(places)])
    wh = Warehouse.from_raw(raw)

    def runs(**options):
        rows = streaks.result_streaks(wh, **options).collect()
        return {r["streak"]: (r["length"], r["first_result_id"], r["last_result_id"]) for r in rows}

    assert runs() == {"win": (3, 4, 6), "podium": (6, 1, 6), "retirement": (1, 7, 7)}
    assert runs(across_seasons=False) == {"win": (2, 1, 2), "podium": (4, 1, 4), "retirement": (1, 7, 7)}


def test_survival_ends_at_zero_when_every_car_fails(spark):
    rows = [result(i, 1, i, 1, i, status=3, laps=laps) for i, laps in enumerate([0, 7, 7, 20], 1)]
    rows += [result(9, 1, 9, 2, 9, status=3, laps=5), result(10, 1, 10, 2, 10, laps=5)]
    raw = delivery(spark, [driver(i, "A", "B") for i in range(1, 11)], [race(1, 2001, 1)], rows)
    got = streaks.mechanical_survival(Warehouse.from_raw(raw)).orderBy("constructor_key", "laps")
    assert [tuple(r)[4:] for r in got.collect()] == [(0, 4, 1, 0.75), (7, 3, 2, 0.25), (20, 1, 1, 0.0), (5, 2, 1, 0.5)]


def test_rolling_form_of_a_driver_in_two_series(spark):
    races = [race(1, 2001, 1, series=1), race(2, 2001, 2, series=2), race(3, 2001, 3, series=1)]
    raw = delivery(spark, [driver(1, "A", "Twice")], races, [result(i, i, 1, 1, 1, points=float(p)) for i, p in ((1, 10), (2, 4), (3, 0))])
    rows = analytics.rolling_form_report(Warehouse.from_raw(raw), 2001, "Twice").orderBy("result_id").collect()
    assert [float(r["rolling_5race_form"]) for r in rows] == [10.0, 4.0, 5.0]
