"""Season analytics over the conformed results.

A season is ``(series_id, year)``: the tables hold several championships.
Every metric here is a grouped aggregate or a window whose partition is a
driver-season, a race or a season, so each task sees a bounded slice of the
data however large the history grows, and algebraic aggregates combine
map-side before the shuffle.  Percentages and means are rounded exactly,
half away from zero (see ``paddock.functions.rounding``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.names import full_name
from paddock.functions.rounding import mean_half_up, ratio_half_up
from paddock.functions.status import ACCIDENT, FINISHED, MECHANICAL
from paddock.plans.warehouse import Warehouse

SEASON = ["series_id", "year"]
DRIVER_SEASON = ["driver_key", "series_id", "year"]


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


# ------------------------------------------------------- championship points

def with_cumulative_points(results: DataFrame) -> DataFrame:
    """Running points of each driver through the season by round.

    The default RANGE frame makes two rows of one driver in one round share a total.
    """
    w = Window.partitionBy(*DRIVER_SEASON).orderBy("round")
    return results.withColumn("cumulative_points", F.sum("points").over(w))


def cumulative_points(wh: Warehouse) -> DataFrame:
    return with_cumulative_points(wh.results()).select(
        "result_id", "driver_key", "series_id", "year", "round", "points", "cumulative_points"
    )


def championship_progression(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Standing after every race of a year: running points and rank with gaps on ties."""
    season = wh.results().filter(F.col("year") == year)
    running = with_cumulative_points(season)
    race = Window.partitionBy("series_id", "year", "round").orderBy(F.col("cumulative_points").desc_nulls_first())
    return (
        running.withColumn("championship_rank_after_race", F.rank().over(race).cast("int"))
        .select(
            "result_id", "driver_key", "forename", "surname", "series_id", "year", "round",
            "race_date", "points", "cumulative_points", "championship_rank_after_race",
        )
        .orderBy("series_id", "year", "round", "championship_rank_after_race", "result_id")
    )


def season_standings(wh: Warehouse, year: int = 2024) -> DataFrame:
    """A year's points per driver name (all series together), highest first."""
    return (
        wh.results().filter(F.col("year") == year)
        .groupBy("forename", "surname")
        .agg(F.sum("points").alias("total_points"))
        .orderBy(F.col("total_points").desc_nulls_first(), F.col("forename").asc_nulls_last(),
                 F.col("surname").asc_nulls_last())
    )


def season_top_n(wh: Warehouse, year: int = 2024, n: int = 5) -> DataFrame:
    return season_standings(wh, year).limit(n)


def points_gap(wh: Warehouse, year: int = 2024) -> DataFrame:
    """Per season of a year: leader, gap to second place and races held."""
    season = wh.results().filter(F.col("year") == year)
    totals = season.groupBy("series_id", "year", "forename", "surname").agg(F.sum("points").alias("total"))
    order = Window.partitionBy(*SEASON).orderBy(
        F.col("total").desc_nulls_first(), F.col("forename").asc_nulls_last(), F.col("surname").asc_nulls_last()
    )
    top2 = totals.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= 2)
    leaders = top2.groupBy(*SEASON).agg(
        F.max(F.when(F.col("_place") == 1, F.col("forename"))).alias("leader_forename"),
        F.max(F.when(F.col("_place") == 1, F.col("surname"))).alias("leader_surname"),
        F.max(F.when(F.col("_place") == 1, F.col("total"))).alias("leader_points"),
        F.max(F.when(F.col("_place") == 2, F.col("total"))).alias("second_points"),
    )
    races = season.groupBy(*SEASON).agg(F.count_distinct("round").alias("races"))
    return leaders.join(races, SEASON).select(
        "series_id", "year", "leader_forename", "leader_surname", "leader_points", "second_points",
        (F.col("leader_points") - F.col("second_points")).alias("points_gap"), "races",
    )


# --------------------------------------------------------------- reliability

def _reliability_counts(results: DataFrame) -> DataFrame:
    known = results.filter(F.col("status_key").isNotNull())
    # The name depends on the key; grouping by it keeps the aggregate hash-based.
    return known.groupBy("constructor_key", "constructor_name", "series_id", "year").agg(
        F.count(F.lit(1)).alias("total_entries"),
        _count_if(F.col("status_category") == MECHANICAL).alias("mechanical_failures"),
        _count_if(F.col("status_category") == ACCIDENT).alias("accidents"),
        _count_if(F.col("status_category") == FINISHED).alias("finishes"),
    )


def constructor_reliability(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Per constructor-season: entries, failures, accidents, finishes and their rates (1 dp, exact)."""
    counts = _reliability_counts(wh.results().filter(F.col("year") == year))
    return counts.select(
        "constructor_key", "constructor_name", "series_id", "year", "total_entries", "mechanical_failures",
        ratio_half_up(F.col("mechanical_failures") * 100, F.col("total_entries"), 1, 4)
        .alias("mechanical_failure_rate_pct"),
        "accidents", "finishes",
        ratio_half_up(F.col("finishes") * 100, F.col("total_entries"), 1, 4).alias("finish_rate_pct"),
    ).orderBy(F.col("mechanical_failure_rate_pct").desc_nulls_first(), "constructor_key", "series_id")


def accident_rate(wh: Warehouse, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    counts = _reliability_counts(wh.results().filter(F.col("year").between(first_year, last_year)))
    return counts.select(
        "constructor_key", "constructor_name", "series_id", "year", "total_entries", "accidents",
        ratio_half_up(F.col("accidents") * 100, F.col("total_entries"), 1, 4).alias("accident_rate_pct"),
    )


# ------------------------------------------------------------------ overtaking

def avg_positions_gained(wh: Warehouse, year: int = 2023, min_races: int = 5) -> DataFrame:
    """Mean places gained from a real grid slot per driver-season, for drivers with enough starts."""
    starts = wh.results().filter((F.col("year") == year) & (F.col("grid") > 0))
    delta = F.col("grid") - F.col("position_order")
    per_driver = starts.groupBy(*DRIVER_SEASON, "forename", "surname").agg(
        F.count(F.lit(1)).alias("races_completed"),
        F.sum(delta).alias("_gain"),
        F.count(delta).alias("_gain_n"),
    )
    return per_driver.filter(F.col("races_completed") >= min_races).select(
        "driver_key", "forename", "surname", "series_id", "year", "races_completed",
        ratio_half_up(F.col("_gain"), F.col("_gain_n"), 2, 10).alias("avg_positions_gained"),
    )


def overtaking_rank(wh: Warehouse, year: int = 2023, min_races: int = 5) -> DataFrame:
    gained = avg_positions_gained(wh, year, min_races)
    w = Window.partitionBy(*SEASON).orderBy(F.col("avg_positions_gained").desc_nulls_first())
    return gained.withColumn("overtaking_rank", F.dense_rank().over(w).cast("int")).orderBy(
        "series_id", "year", "overtaking_rank", "driver_key"
    )


# ------------------------------------------------------------------------ form

def most_common_surname(wh: Warehouse, year: int | None = None) -> str | None:
    """Default surname for the per-surname reports: the surname shared by most drivers.

    With a year, only drivers with results in that year are counted.  Ties go
    to the alphabetically first surname.  Returns one value to the driver.
    """
    if year is None:
        drivers = wh.dim_driver.select("driver_key", "surname")
    else:
        drivers = wh.results().filter(F.col("year") == year).select("driver_key", "surname").distinct()
    row = (
        drivers.filter(F.col("surname").isNotNull())
        .groupBy("surname").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("surname").asc())
        .first()
    )
    return None if row is None else row["surname"]


def rolling_form_report(wh: Warehouse, year: int = 2023, surname: str | None = None) -> DataFrame:
    """Five-race rolling mean of points through one season for every driver with a surname.

    The surname filter sits on the driver side of the join, below the window,
    so only those drivers' rows are ever windowed.
    """
    if surname is None:
        surname = most_common_surname(wh, year)
    rows = wh.results().filter((F.col("year") == year) & (F.col("surname") == F.lit(surname)))
    w = Window.partitionBy(*DRIVER_SEASON).orderBy("round", "result_id").rowsBetween(-4, 0)
    return rows.select(
        "result_id", "driver_key", "forename", "surname", "series_id", "round", "race_date", "points",
        mean_half_up(F.sum("points").over(w), F.count("points").over(w), 2, 2, 10).alias("rolling_5race_form"),
    )


def driver_history(wh: Warehouse, surname: str | None = None, n: int = 10) -> DataFrame:
    """The first n results, by year and round, of all drivers with a surname."""
    if surname is None:
        surname = most_common_surname(wh)
    return (
        wh.results().filter(F.col("surname") == F.lit(surname))
        .orderBy(F.col("year").asc_nulls_last(), F.col("round").asc_nulls_last(), "result_id")
        .limit(n)
        .select("result_id", "forename", "surname", "year", "race_name", "position", "points")
    )


# ------------------------------------------------------------------- teammates

def _pair_side(rows: DataFrame, suffix: str, extra: list[str]) -> DataFrame:
    cols = ["result_id", "driver_key", "position_order"] + extra
    return rows.select(
        "race_key", "constructor_key", *[F.col(c).alias(f"{c}_{suffix}") for c in cols]
    )


def teammate_pair_rows(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Pairs of rows of the same race and constructor with driver_a_key < driver_b_key.

    An equi-join on (race, constructor) with a residual inequality: each task
    holds the cars of one team in one race, so the pair count is bounded by
    the team size, never by how many results a team has overall.
    """
    extra = extra or []
    a = _pair_side(rows, "a", extra)
    b = _pair_side(rows, "b", extra)
    return a.join(b, ["race_key", "constructor_key"]).filter(F.col("driver_key_a") < F.col("driver_key_b"))


def teammate_pairs(wh: Warehouse) -> DataFrame:
    pairs = teammate_pair_rows(wh.results())
    return pairs.select(
        "race_key", "constructor_key",
        F.col("result_id_a").alias("result_a_id"), F.col("result_id_b").alias("result_b_id"),
        F.col("driver_key_a").alias("driver_a_key"), F.col("driver_key_b").alias("driver_b_key"),
        F.col("position_order_a").alias("position_a"), F.col("position_order_b").alias("position_b"),
    )


def teammate_head_to_head(wh: Warehouse, year: int = 2023) -> DataFrame:
    """Head-to-head finishing record of every teammate pair per constructor-season of a year."""
    rows = wh.results().filter(F.col("year") == year).withColumn("name", full_name("forename", "surname"))
    pairs = teammate_pair_rows(rows, ["series_id", "year", "constructor_name", "name"])
    return (
        pairs.groupBy(
            "constructor_key", F.col("series_id_a").alias("series_id"), F.col("year_a").alias("year"),
            F.col("driver_key_a").alias("driver_a_key"), F.col("driver_key_b").alias("driver_b_key"),
            F.col("constructor_name_a").alias("constructor_name"),
            F.col("name_a").alias("driver_a"), F.col("name_b").alias("driver_b"),
        )
        .agg(
            _count_if(F.col("position_order_a") < F.col("position_order_b")).alias("a_wins"),
            _count_if(F.col("position_order_a") > F.col("position_order_b")).alias("b_wins"),
            F.count(F.lit(1)).alias("races_together"),
        )
        .select(
            "constructor_key", "constructor_name", "series_id", "year", "driver_a_key", "driver_a",
            "driver_b_key", "driver_b", "a_wins", "b_wins", "races_together",
        )
        .orderBy(F.col("races_together").desc(), "constructor_key", "driver_a_key", "driver_b_key")
    )


# ---------------------------------------------------------------- season views

def season_coverage(wh: Warehouse, min_year: int = 2023) -> DataFrame:
    """Per season from a start year: distinct rounds and the last race date (race dimension only)."""
    return (
        wh.dim_race.filter(F.col("year") >= min_year)
        .groupBy(*SEASON)
        .agg(F.count_distinct("round").alias("races_count"), F.max("race_date").alias("last_race"))
    )


def season_summary(wh: Warehouse) -> DataFrame:
    """One overview row per season with results; a tie for the lead goes to the lowest driver key.

    Results are read and aggregated once, per driver-season; the season's
    figures are sums over its drivers, of whom each has a few teams at most.
    """
    drivers = wh.results().groupBy(*SEASON, "driver_key").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").alias("points"),
        F.collect_set("constructor_key").alias("teams"),
    )
    order = Window.partitionBy(*SEASON).orderBy(F.col("points").desc_nulls_last(), F.col("driver_key").asc())
    place = F.col("_place")
    per_season = drivers.withColumn("_place", F.row_number().over(order)).groupBy(*SEASON).agg(
        F.sum("entries").alias("entries"),
        F.count("driver_key").alias("drivers"),
        F.size(F.array_distinct(F.flatten(F.collect_list("teams")))).cast("long").alias("constructors"),
        F.sum("points").cast(drivers.schema["points"].dataType).alias("total_points"),
        F.max(F.when(place == 1, F.col("driver_key"))).alias("leader_driver_key"),
        F.max(F.when(place == 1, F.col("points"))).alias("leader_points"),
        F.max(F.when(place == 2, F.col("points"))).alias("runner_up_points"),
    )
    calendar = wh.dim_race.groupBy(*SEASON).agg(
        F.count_distinct("round").alias("races_count"), F.max("race_date").alias("last_race")
    )
    return (
        per_season.join(calendar, SEASON, "left")
        .select(
            "series_id", "year", "races_count", "last_race", "entries", "drivers", "constructors",
            "total_points", "leader_driver_key", "leader_points", "runner_up_points",
        )
    )


def constructor_season_scorecard(wh: Warehouse) -> DataFrame:
    """Per constructor-season: points, position, wins, podiums and reliability counts."""
    res = wh.results()
    cards = res.groupBy("constructor_key", "constructor_name", *SEASON).agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("points").alias("points"),
        _count_if(F.col("position_order") == 1).alias("wins"),
        _count_if(F.col("position_order") <= 3).alias("podiums"),
        _count_if(F.col("status_category") == MECHANICAL).alias("mechanical_failures"),
        _count_if(F.col("status_category") == ACCIDENT).alias("accidents"),
        _count_if(F.col("status_category") == FINISHED).alias("finishes"),
    )
    order = Window.partitionBy(*SEASON).orderBy(F.col("points").desc_nulls_last())
    return cards.withColumn("season_position", F.rank().over(order).cast("int")).select(
        "constructor_key", "constructor_name", "series_id", "year", "entries", "points", "season_position",
        "wins", "podiums", "mechanical_failures", "accidents", "finishes",
    )


def qualifying_to_finish(wh: Warehouse) -> DataFrame:
    """Per driver-season: mean qualifying place against mean finishing order (exact, 2 dp).

    Each qualifying row is paired with the driver's best finishing order in
    that race (a driver can hold two result rows in one race), so no row is
    counted twice.  Nearly every driver has one row per race, so the rows are
    brought together before they are reduced.
    """
    quali = wh.qualifying().select("race_key", "driver_key", F.col("position").alias("qualifying_position"))
    rows = wh.results().repartition("race_key", "driver_key")
    finish = rows.groupBy("race_key", "driver_key", "series_id", "year", "forename", "surname").agg(
        F.min("position_order").alias("finish_position")
    )
    paired = quali.join(finish, ["race_key", "driver_key"], "inner")
    gained = F.col("qualifying_position") - F.col("finish_position")
    per_driver = paired.groupBy("driver_key", "forename", "surname", "series_id", "year").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("qualifying_position").alias("_q"), F.count("qualifying_position").alias("_qn"),
        F.sum("finish_position").alias("_f"), F.count("finish_position").alias("_fn"),
        F.sum(gained).alias("_g"), F.count(gained).alias("_gn"),
    )
    return per_driver.select(
        "driver_key", "forename", "surname", "series_id", "year", "races",
        ratio_half_up(F.col("_q"), F.col("_qn"), 2, 10).alias("avg_qualifying_position"),
        ratio_half_up(F.col("_f"), F.col("_fn"), 2, 10).alias("avg_finish_position"),
        ratio_half_up(F.col("_g"), F.col("_gn"), 2, 10).alias("avg_places_gained_from_qualifying"),
    )
