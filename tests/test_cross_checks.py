"""Relations between jobs that compute the same quantity two ways, on the small delivery."""

import decimal
import os

from pyspark.sql import functions as F

from paddock.plans import analytics, features
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import RawTables
from tests.conftest import data_root


def _half_up(value, places):
    q = decimal.Decimal(1).scaleb(-places)
    return decimal.Decimal(repr(value)).quantize(q, rounding=decimal.ROUND_HALF_UP)


def _warehouse(spark):
    return Warehouse.from_raw(RawTables(spark, os.path.join(data_root(), "sf0.001")))


def test_last_running_grid_mean_equals_mean_places_gained(spark):
    wh = _warehouse(spark)
    gained = {(r["driver_key"], r["series_id"]): r["avg_positions_gained"]
              for r in analytics.avg_positions_gained(wh, 2023, 1).collect()}
    unknown_status = {(r["driver_key"], r["series_id"]) for r in wh.results()
                      .filter((F.col("year") == 2023) & F.col("status_key").isNull()).collect()}
    running = features.add_grid_delta(features.results_base(wh).filter(F.col("year") == 2023))
    last = (running.filter(F.col("grid_delta_running_avg").isNotNull())
            .groupBy("driver_key", "series_id")
            .agg(F.max_by("grid_delta_running_avg", F.struct("race_date", "result_id")).alias("m")))
    compared = 0
    for r in last.collect():
        key = (r["driver_key"], r["series_id"])
        if key in unknown_status:
            continue
        assert _half_up(r["m"], 2) == gained[key], key
        compared += 1
    assert compared > 10


def test_rolling_report_equals_rounded_rolling_feature(spark):
    wh = _warehouse(spark)
    surname = analytics.most_common_surname(wh, 2023)
    report = {r["result_id"]: r["rolling_5race_form"]
              for r in analytics.rolling_form_report(wh, 2023, surname).collect()}
    feature = features.rolling_form(wh).join(
        wh.results().select("result_id", "surname", "status_key"), "result_id"
    ).filter((F.col("year") == 2023) & (F.col("surname") == surname))
    rows = feature.collect()
    assert rows and all(r["status_key"] is not None for r in rows)
    # The report orders a season by round, the feature by race date; postponed
    # races make those differ, so compare only drivers whose two orders agree.
    # Rows with an unknown status are in the report but not in the feature base.
    order = wh.results().filter((F.col("year") == 2023) & (F.col("surname") == surname)).select(
        "driver_key", "result_id", "round", "race_date", "status_key").collect()
    by_driver = {}
    for r in order:
        by_driver.setdefault(r["driver_key"], []).append(r)
    same_order = {d for d, rs in by_driver.items()
                  if all(x["status_key"] is not None for x in rs)
                  and [x["result_id"] for x in sorted(rs, key=lambda x: (x["round"], x["result_id"]))]
                  == [x["result_id"] for x in sorted(rs, key=lambda x: (x["race_date"], x["result_id"]))]}
    compared = 0
    for r in rows:
        if r["driver_key"] in same_order:
            assert _half_up(r["rolling_form_index"], 2) == report[r["result_id"]], r["result_id"]
            compared += 1
    assert compared > 0
