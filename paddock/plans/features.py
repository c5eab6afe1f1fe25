"""Per-result features for modelling.

All season features use one window specification, a driver-season ordered by
race date then result id, so Spark plans a single shuffle and sort for all of
them.  Frames count rows, include the current race and never look ahead, so
a later race can never change an earlier feature.

The teammate difference pairs each result with its teammates' results in the
same race; a team runs at most a few cars, so the pairs stay bounded by team
size.  ``teammate_delta_mean`` needs no pairs at all: it derives the mean
from team and driver sums in the same race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.rounding import half_even, ratio_half_up
from paddock.functions.status import FINISHED
from paddock.operators.asof import latest_before
from paddock.operators.sorting import sorted_rows
from paddock.plans.warehouse import Warehouse

BASE_COLUMNS = [
    "result_id", "driver_key", "forename", "surname", "constructor_key", "constructor_name",
    "race_key", "series_id", "year", "round", "race_date", "grid", "position_order", "points", "status",
]

FEATURE_COLUMNS = BASE_COLUMNS + [
    "rolling_form_index", "status_category", "is_finished", "races_so_far", "finishes_so_far",
    "reliability_rate", "grid_delta", "grid_delta_running_avg", "teammate_finish_delta",
]


def season_order() -> Window:
    """A driver's rows of one season (series and year) in race order, ties on a date by result id."""
    return Window.partitionBy("driver_key", "series_id", "year").orderBy(
        F.col("race_date").asc_nulls_last(), F.col("result_id").asc()
    )


def results_base(wh: Warehouse, by_race: bool = False) -> DataFrame:
    """Result rows with a known status and their driver, constructor, race and status attributes."""
    return wh.results(by_race).filter(F.col("status_key").isNotNull()).select(BASE_COLUMNS + ["status_category", "race_id"])


def add_rolling_form(base: DataFrame, window: int = 5) -> DataFrame:
    """Mean points over this race and up to ``window - 1`` before it in the season; NULL points skipped."""
    frame = season_order().rowsBetween(-(window - 1), 0)
    return base.withColumn("rolling_form_index", F.avg(F.col("points").cast("double")).over(frame))


def add_reliability(base: DataFrame) -> DataFrame:
    """Finish flag and season-to-date finish percentage (1 dp, half to even on the double)."""
    order = season_order()
    to_date = order.rowsBetween(Window.unboundedPreceding, 0)
    with_flag = base.withColumn("is_finished", (F.col("status_category") == FINISHED).cast("int"))
    return (
        with_flag
        .withColumn("races_so_far", F.row_number().over(order).cast("int"))
        .withColumn("finishes_so_far", F.sum("is_finished").over(to_date).cast("int"))
        .withColumn(
            "reliability_rate",
            half_even(F.col("finishes_so_far") / F.col("races_so_far") * 100, 1),
        )
    )


def add_grid_delta(base: DataFrame) -> DataFrame:
    """Raw places gained, and its season-to-date mean over starts from a real grid slot.

    Rows without a grid slot keep their raw delta, are left out of the mean
    and get a NULL mean rather than the previous value.
    """
    to_date = season_order().rowsBetween(Window.unboundedPreceding, 0)
    real_start = F.col("grid") > 0
    delta = F.col("grid") - F.col("position_order")
    return base.withColumn("grid_delta", delta.cast("int")).withColumn(
        "grid_delta_running_avg", F.when(real_start, F.avg(F.when(real_start, delta)).over(to_date))
    )


def rolling_form(wh: Warehouse, window: int = 5) -> DataFrame:
    return add_rolling_form(results_base(wh), window).select(
        "result_id", "driver_key", "series_id", "year", "race_date", "points", "rolling_form_index"
    )


def reliability_rate(wh: Warehouse) -> DataFrame:
    return add_reliability(results_base(wh)).select(
        "result_id", "driver_key", "series_id", "year", "status_category", "is_finished",
        "races_so_far", "finishes_so_far", "reliability_rate",
    )


def grid_delta_running_avg(wh: Warehouse) -> DataFrame:
    return add_grid_delta(results_base(wh)).select(
        "result_id", "driver_key", "series_id", "year", "grid", "position_order", "grid_delta",
        "grid_delta_running_avg",
    )


def latest_per_group(wh: Warehouse) -> DataFrame:
    """End-of-season reliability of each driver-season.

    The last season-to-date row covers the whole season, so it equals the
    season's totals and needs no window: counts combine before the shuffle.
    """
    finished = (F.col("status_category") == FINISHED).cast("int")
    return (
        results_base(wh).groupBy("driver_key", "forename", "surname", "series_id", "year")
        .agg(F.count(F.lit(1)).cast("int").alias("races_so_far"), F.sum(finished).cast("int").alias("finishes_so_far"))
        .withColumn("reliability_rate", half_even(F.col("finishes_so_far") / F.col("races_so_far") * 100, 1))
    )


def teammate_delta_rows(base: DataFrame) -> DataFrame:
    """Every ordered pair of results of one team in one race with different drivers."""
    own = base.select(
        "result_id", "driver_key", "race_key", "constructor_key", "year", "round", "forename", "surname",
        "constructor_name", "position_order",
    )
    mate = base.select(
        "race_key", "constructor_key",
        F.col("result_id").alias("result_id_teammate"),
        F.col("driver_key").alias("driver_key_teammate"),
        F.col("position_order").alias("position_order_teammate"),
    )
    return (
        own.join(mate, ["race_key", "constructor_key"])
        .filter(F.col("driver_key") != F.col("driver_key_teammate"))
        .withColumn(
            "teammate_finish_delta",
            (F.col("position_order_teammate") - F.col("position_order")).cast("int"),
        )
    )


def teammate_delta(wh: Warehouse) -> DataFrame:
    return teammate_delta_rows(results_base(wh)).select(
        "result_id", "result_id_teammate", "driver_key", "race_key", "year", "round", "forename",
        "surname", "constructor_name", "position_order", "driver_key_teammate",
        "position_order_teammate", "teammate_finish_delta",
    )


def teammate_delta_mean(wh: Warehouse) -> DataFrame:
    """Mean finishing difference to all teammates in the race, without building pairs.

    For a row r, its teammates are the team's rows with another driver, so
    their count and position sum are the team's totals minus the totals of
    r's own driver in that race.  Both windows cluster on (race, constructor)
    and share one shuffle.
    """
    base = results_base(wh)
    team = Window.partitionBy("race_key", "constructor_key")
    same_driver = Window.partitionBy("race_key", "constructor_key", "driver_key")
    pos = F.col("position_order")
    mates = F.count(F.lit(1)).over(team) - F.count(F.lit(1)).over(same_driver)
    mates_placed = F.count(pos).over(team) - F.count(pos).over(same_driver)
    mates_sum = F.sum(pos).over(team) - F.sum(pos).over(same_driver)
    mean = F.when(
        pos.isNotNull() & (F.col("_placed") > 0),
        (F.col("_sum") - pos * F.col("_placed")).cast("double") / F.col("_placed"),
    )
    return (
        base.select("result_id", "driver_key", "race_key", "position_order",
                    mates.alias("teammate_count"), mates_placed.alias("_placed"),
                    F.coalesce(mates_sum, F.lit(0)).alias("_sum"))
        .select("result_id", "driver_key", "race_key", "teammate_count",
                mean.alias("teammate_finish_delta_mean"))
    )


def add_teammate_differences(base: DataFrame) -> DataFrame:
    """Add ``mate_deltas``: the finishing differences to the teammates of all the driver's entries in the race.

    Both windows look at rows of one race only, so a base that holds these together is not shuffled.
    """
    race = ["race_id", "race_key"]
    cars = F.collect_list(F.struct("driver_key", "position_order")).over(Window.partitionBy(*race, "constructor_key"))
    own = F.transform(
        F.filter("_cars", lambda car: car["driver_key"] != F.col("driver_key")),
        lambda car: (car["position_order"] - F.col("position_order")).cast("int"),
    )
    entries = F.collect_list("_own").over(Window.partitionBy(*race, "driver_key"))
    return base.withColumn("_cars", cars).withColumn("_own", own).drop("_cars").withColumn(
        "mate_deltas", F.flatten(entries)
    ).drop("_own")


def feature_store(wh: Warehouse, window: int = 5, base: DataFrame | None = None) -> DataFrame:
    """The per-result feature table (23 columns).

    Each result has one row for every teammate difference of its driver in the race, so a
    driver in a team of k >= 2 cars has k - 1 rows per race; a lone entrant
    keeps one row with a NULL difference.  The differences travel with their result as a
    list until the season features are there.  ``base`` may be a part of ``results_base``.
    """
    base = base if base is not None else results_base(wh, by_race=True)
    features = add_grid_delta(add_reliability(add_rolling_form(add_teammate_differences(base), window)))
    return features.withColumn("teammate_finish_delta", F.explode_outer("mate_deltas")).select(FEATURE_COLUMNS)


def qualifying_features(wh: Warehouse) -> DataFrame:
    """Every qualifying entry with the driver's features after the last race before that day."""
    entries = wh.qualifying().join(wh.dim_race.select("race_key", "race_date"), "race_key").select(
        "qualify_id", "race_key", "driver_key", "race_date"
    )
    features = add_grid_delta(add_reliability(add_rolling_form(results_base(wh)))).select(
        "driver_key", "race_date", "result_id", "rolling_form_index", "reliability_rate", "grid_delta_running_avg"
    )
    last = F.col("latest.race_date")
    return latest_before(entries, features, ["driver_key"], "race_date", ["result_id"]).select(
        "qualify_id", "race_key", "driver_key", "race_date",
        F.col("latest.result_id").alias("last_result_id"), last.alias("last_race_date"),
        F.datediff("race_date", last).alias("days_since"),
        "latest.rolling_form_index", "latest.reliability_rate", "latest.grid_delta_running_avg",
    )


def driver_season_scorecard(wh: Warehouse) -> DataFrame:
    """Per driver-season: points, final position, wins, podiums, mean gain and final reliability.

    Reliability counts results with a known status only; without any it is NULL.
    """
    res = wh.results()
    delta = F.when(F.col("grid") > 0, F.col("grid") - F.col("position_order"))
    known = F.col("status_key").isNotNull()
    cards = res.groupBy("driver_key", "series_id", "year", "forename", "surname").agg(
        F.count_if(known).alias("_known"),
        F.sum(F.when(known, (F.col("status_category") == FINISHED).cast("int"))).alias("_finishes"),
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").alias("points"),
        F.count_if(F.col("position_order") == 1).alias("wins"),
        F.count_if(F.col("position_order") <= 3).alias("podiums"),
        F.sum(delta).alias("_gain"),
        F.count(delta).alias("_starts"),
    )
    order = Window.partitionBy("series_id", "year").orderBy(F.col("points").desc_nulls_last())
    return cards.withColumn("season_position", F.rank().over(order).cast("int")).select(
        "driver_key", "forename", "surname", "series_id", "year", "entries", "points", "season_position",
        "wins", "podiums", ratio_half_up(F.col("_gain"), F.col("_starts"), 2, 10).alias("avg_positions_gained"),
        half_even(F.try_divide("_finishes", "_known") * 100, 1).alias("final_reliability_rate"),
    )


def sorted_preview(wh: Warehouse, n: int = 5, end: str = "head") -> DataFrame:
    """First or last n results in race-date order, presented ascending."""
    base = results_base(wh).select("result_id", "driver_key", "race_date", "points")
    return sorted_rows(base, [("race_date", True), ("result_id", True)], n, end)
