"""A hot constructor key: skew-join splitting changes the plan, never the result."""

import contextlib

from paddock.plans import analytics, features
from paddock.plans.warehouse import Warehouse
from tests.builders import delivery, driver, race, result

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def session_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def skewed_delivery(spark):
    # Made-up season: team 1 enters half of all cars, the rest spread over 40 teams.
    races = [race(r, 2023, r) for r in range(1, 21)]
    results, rid = [], 1
    for r in range(1, 21):
        for d in range(1, 81):
            team = 1 if d <= 40 else d
            results.append(result(rid, r, d, team, d, grid=(d * 7) % 81, points=float(max(0, 11 - d))))
            rid += 1
    drivers = [driver(d, f"F{d}", f"S{d}") for d in range(1, 81)]
    return delivery(spark, drivers, races, results)


def test_skew_join_split_keeps_results(spark):
    raw = skewed_delivery(spark)
    baseline = sorted(tuple(r) for r in analytics.constructor_reliability(Warehouse.from_raw(raw), 2023).collect())
    deltas = sorted(tuple(r) for r in features.teammate_delta_mean(Warehouse.from_raw(raw)).collect())
    with session_conf(spark, SKEW_CONF):
        report = analytics.constructor_reliability(Warehouse.from_raw(raw), 2023)
        got = sorted(tuple(r) for r in report.collect())
        plan = report._jdf.queryExecution().executedPlan().toString()
        skewed_deltas = sorted(tuple(r) for r in features.teammate_delta_mean(Warehouse.from_raw(raw)).collect())
    assert "SortMergeJoin" in plan
    assert "skew=true" in plan
    assert got == baseline
    assert skewed_deltas == deltas
