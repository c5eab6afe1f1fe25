"""Dense keys, quantiles, CSV round trip, name matching and the JDBC round trip."""

import random
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.keys import dense_keys, with_bucket
from paddock.operators.quantiles import approx_quartiles, exact_quartiles
from paddock.plans.careers import driver_career_enrichment


@pytest.mark.parametrize("outlier", [None, 2**60])
def test_dense_keys_match_a_global_numbering(spark, outlier):
    rng = random.Random(7)
    ids = rng.sample(range(-500, 5000), 300) + ([outlier] if outlier else [])
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id long, v string").repartition(5)
    keyed = dense_keys(df, "id", "k", "int")
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("id")))
    assert sorted(map(tuple, keyed.select("id", "k").collect())) == sorted(map(tuple, expected.select("id", "k").collect()))
    assert keyed.columns[0] == "k"


@pytest.mark.parametrize("cuts", [[], [4], [3, 3, 9], list(range(-20, 400, 7)), list(range(64))])
def test_ids_find_their_bucket_without_a_look_at_every_cut(spark, cuts):
    found = with_bucket(spark.createDataFrame([(i,) for i in [None, *range(-30, 410)]], "id long"), "id", cuts)
    assert all(b == (None if i is None else bisect_right(sorted(set(cuts)), i)) for i, b in found.collect())
    keyed = dense_keys(spark.range(3), "id", "k", cuts=cuts)
    assert "lambda" not in keyed._jdf.queryExecution().analyzed().toString()


def test_dense_keys_number_missing_ids_last_and_accept_stale_cuts(spark):
    df = spark.createDataFrame([(5,), (None,), (3,), (9,)], "id long")
    for cuts in (None, [], [4], [100, 200]):
        got = {r["id"]: r["k"] for r in dense_keys(df, "id", "k", cuts=cuts).collect()}
        assert got == {3: 1, 5: 2, 9: 3, None: 4}
    assert dense_keys(df.limit(0), "id", "k").count() == 0


def test_exact_quartiles_match_linear_interpolation(spark):
    rng = random.Random(3)
    data = [(g, rng.randint(-20, 20)) for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    data += [("hot", rng.randint(-5, 5)) for _ in range(2000)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r["g"]: r for r in exact_quartiles(df, "g", "v").collect()}
    for g in {x for x, _ in data}:
        values = np.array([v for x, v in data if x == g])
        row = got[g]
        assert row["count"] == len(values) and row["min"] == values.min() and row["max"] == values.max()
        for name, p in (("q1", 25), ("median", 50), ("q3", 75)):
            assert row[name] == pytest.approx(np.percentile(values, p, method="linear"))


def test_approx_quartiles_stay_within_rank_error(spark):
    rng = random.Random(11)
    data = [(g, rng.randint(-30, 30)) for g in ("x", "y") for _ in range(3000)]
    df = spark.createDataFrame(data, "g string, v int")
    for row in approx_quartiles(df, "g", "v").collect():
        values = sorted(v for x, v in data if x == row["g"])
        n = len(values)
        tolerance = max(1, 0.01 * n)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(i - target) for i in ranks) <= tolerance


def test_career_matching_by_normalised_name(spark):
    # Invented drivers and career rows.
    drivers = spark.createDataFrame([
        (1, 1, "Zoë", "Maré"), (2, 2, "Ann", "Twin"), (3, 3, "Ann", "Twin"), (4, 4, "Solo", "Rider"),
        (5, 5, "No", "Career"),
    ], "driver_key int, driver_id long, forename string, surname string")
    careers = spark.createDataFrame([
        ("  zoë  MARÉ ", 1, 10, 20, 0.1, 0.2), ("  zoë  MARÉ ", 1, 10, 20, 0.1, 0.2),
        ("Ann Twin", 0, 1, 2, 0.0, 0.1), ("Solo Rider", 0, 0, 1, 0.0, 0.05), ("solo rider", 2, 3, 4, 0.3, 0.4),
    ], "Driver string, Championships long, Race_Wins long, Podiums long, Win_Rate double, Podium_Rate double")
    got = {r["driver_id"]: r for r in driver_career_enrichment(drivers, careers).collect()}
    assert got[1]["match_status"] == "matched" and got[1]["race_wins"] == 10
    assert got[2]["match_status"] == "ambiguous" and got[3]["match_status"] == "ambiguous"
    assert got[4]["match_status"] == "ambiguous" and got[4]["race_wins"] is None
    assert got[5]["match_status"] == "unmatched"


def test_sorted_rows_head_and_tail(spark):
    from paddock.operators.sorting import sorted_rows
    df = spark.createDataFrame([(1, None), (2, 5), (3, 5), (4, 1), (5, 9)], "id int, v int")
    # Descending puts the NULL first, ascending puts it last.
    keys = [("v", False), ("id", True)]
    assert [r["id"] for r in sorted_rows(df, keys).collect()] == [1, 5, 2, 3, 4]
    assert [r["id"] for r in sorted_rows(df, keys, 2).collect()] == [1, 5]
    assert [r["id"] for r in sorted_rows(df, keys, 2, "tail").collect()] == [3, 4]
    up = [("v", True), ("id", True)]
    assert [r["id"] for r in sorted_rows(df, up, 2, "tail").collect()] == [5, 1]
