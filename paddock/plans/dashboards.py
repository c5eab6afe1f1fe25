"""The flat dashboard view and the queries behind each dashboard tile.

The view denormalises every result with a known status and a known circuit
into 19 typed columns.  Dashboard queries group by display names (different
drivers who share a name merge, as they do on the dashboards) and use the
three-class status scheme.  Top-n selections rank names with a global
``orderBy().limit(n)``, which Spark runs as a per-partition top-n followed by
a merge of n rows per partition; the n kept names (a proven size bound) are
then broadcast back as a semi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.names import full_name
from paddock.functions.status import ACCIDENT, FINISHED, MECHANICAL_OTHER
from paddock.operators.quantiles import exact_quartiles
from paddock.plans.warehouse import PublishedWarehouse, Warehouse

VIEW_COLUMNS = [
    ("result_id", "bigint"), ("driver_name", "string"), ("driver_nationality", "string"),
    ("constructor_name", "string"), ("constructor_nationality", "string"), ("circuit_name", "string"),
    ("circuit_country", "string"), ("year", "int"), ("round", "int"), ("race_date", "date"),
    ("race_name", "string"), ("grid", "int"), ("finish_position", "int"), ("points", "double"),
    ("laps", "int"), ("status", "string"), ("status_category", "string"), ("grid_delta", "int"),
    ("series_id", "bigint"),
]

VIEW_SCHEMA_DDL = ", ".join(f"{name} {kind}" for name, kind in VIEW_COLUMNS)


def bi_view(wh: Warehouse | PublishedWarehouse, whole: bool = False, gathered_by: str | None = None) -> DataFrame:
    """One typed row per result with a known status and a race at a known circuit.

    Rows without a grid slot stay, with a NULL grid delta. ``whole`` is for jobs that
    read the rows of all seasons of a conformed warehouse, and can have them ``gathered_by`` a column.
    """
    circuits = F.broadcast(
        wh.dim_circuit.select("circuit_key", F.col("name").alias("circuit_name"),
                              F.col("country").alias("circuit_country"))
    )
    rows = (
        (wh.results(by_race=True, gathered_by=gathered_by) if whole else wh.results())
        .filter(F.col("status_key").isNotNull())
        .join(circuits, "circuit_key", "inner")
        .withColumn("driver_name", full_name("forename", "surname"))
        .withColumn("finish_position", F.col("position_order"))
        .withColumn("status_category", F.col("status_category_bi"))
        .withColumn("grid_delta", F.when(F.col("grid") > 0, F.col("grid") - F.col("position_order")))
    )
    return rows.select([F.col(name).cast(kind).alias(name) for name, kind in VIEW_COLUMNS])


def with_flags(view: DataFrame) -> DataFrame:
    """0/1 win, podium, retirement, mechanical and finish flags; a NULL input gives 0."""
    if "is_win" in view.columns:
        return view

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    return view.withColumns({
        "is_win": flag(F.col("finish_position") == 1),
        "is_podium": flag(F.col("finish_position") <= 3),
        "is_dnf": flag(F.col("status_category") != FINISHED),
        "is_mechanical": flag(F.col("status_category") == MECHANICAL_OTHER),
        "is_finished": flag(F.col("status_category") == FINISHED),
    })


def result_flags(view: DataFrame) -> DataFrame:
    return with_flags(view).select("result_id", "is_win", "is_podium", "is_dnf", "is_mechanical", "is_finished")


def years(view: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return view.filter(F.col("year").between(first_year, last_year))


def top_names(view: DataFrame, measure: F.Column, n: int, name: str = "driver_name") -> DataFrame:
    """The n names with the highest measure, ties to the alphabetically first name."""
    return (
        view.groupBy(name).agg(measure.alias("_measure"))
        .orderBy(F.col("_measure").desc_nulls_last(), F.col(name).asc_nulls_last())
        .limit(n)
    )


def keep_names(view: DataFrame, names: DataFrame, name: str = "driver_name") -> DataFrame:
    """Semi-join on a small, size-bounded list of names (for example a top-n)."""
    return view.join(F.broadcast(names.select(name)), view[name].eqNullSafe(names[name]), "left_semi")


def member_filter(view: DataFrame, names: Sequence[str], mode: str = "keep") -> DataFrame:
    """Rows whose driver name is (keep) or is not (exclude) in the list; exact match.

    A NULL name is in no list, so it appears only in exclude mode.
    """
    listed = F.col("driver_name").isin(list(names)) if names else F.lit(False)
    if mode == "keep":
        return view.filter(F.coalesce(listed, F.lit(False)))
    if mode == "exclude":
        return view.filter(~F.coalesce(listed, F.lit(False)))
    raise ValueError("mode must be 'keep' or 'exclude'")


def slice_results(view: DataFrame, first_year: int = 2020, last_year: int = 2024,
                  constructor_name: str | None = None, max_finish: int | None = None) -> DataFrame:
    rows = years(view, first_year, last_year)
    if constructor_name is not None:
        rows = rows.filter(F.col("constructor_name") == F.lit(constructor_name))
    if max_finish is not None:
        rows = rows.filter(F.col("finish_position") <= max_finish)
    return rows.select("result_id", "driver_name", "constructor_name", "year", "round", "finish_position", "points")


def top_n_members(view: DataFrame, first_year: int = 2020, last_year: int = 2024, n: int = 5,
                  candidates: Sequence[str] | None = None) -> DataFrame:
    """All rows of the years for the n top-scoring names of those years (optionally among candidates)."""
    rows = years(view, first_year, last_year)
    pool = member_filter(rows, candidates, "keep") if candidates is not None else rows
    top = top_names(pool, F.sum("points"), n)
    return keep_names(rows, top).select("result_id", "driver_name", "year", "points")


def top_driver_progression(view: DataFrame, year: int = 2023, n: int = 5) -> DataFrame:
    rows = view.filter(F.col("year") == year)
    top = top_names(rows, F.sum("points"), n)
    per_round = keep_names(rows, top).groupBy("driver_name", "round").agg(F.sum("points").alias("round_points"))
    running = Window.partitionBy("driver_name").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.withColumn("cumulative_points", F.sum("round_points").over(running))


def failure_rate_heatmap(view: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Share of Mechanical/Other results per constructor name and year (long form)."""
    return (
        years(view, first_year, last_year)
        .groupBy("constructor_name", "year")
        .agg(F.count(F.lit(1)).alias("entries"),
             F.count_if(F.col("status_category") == MECHANICAL_OTHER).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("entries"))
    )


def failure_rate_matrix(heatmap: DataFrame, year_list: Sequence[int]) -> DataFrame:
    """The heatmap pivoted to constructor x year; absent pairs are NULL."""
    return heatmap.groupBy("constructor_name").pivot("year", list(year_list)).agg(F.first("failure_rate"))


def constructor_wins_podiums(view: DataFrame, year_list: Sequence[int] = (2023,)) -> DataFrame:
    flagged = with_flags(view.filter(F.col("year").isin(list(year_list))))
    return (
        flagged.groupBy("constructor_name")
        .agg(F.sum("is_win").cast("bigint").alias("wins"), F.sum("is_podium").cast("bigint").alias("podiums"))
        .orderBy(F.col("wins").desc(), F.col("constructor_name").asc_nulls_last())
    )


def constructor_finish_rate(view: DataFrame, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    """Pooled 1 - Mechanical/Other share per constructor name: accidents count as finishes."""
    return (
        years(view, first_year, last_year)
        .groupBy("constructor_name")
        .agg(F.count(F.lit(1)).alias("entries"),
             F.count_if(F.col("status_category") == MECHANICAL_OTHER).alias("_failures"))
        .select("constructor_name", "entries", (1 - F.col("_failures") / F.col("entries")).alias("finish_rate"))
        .orderBy(F.col("finish_rate").desc(), F.col("constructor_name").asc_nulls_last())
    )


def dashboard_avg_position_gained(view: DataFrame, first_year: int = 2020, last_year: int = 2024,
                                  excluded: Sequence[str] = ()) -> DataFrame:
    """Mean raw grid-to-finish gain per name; rows without a grid slot count with their raw value."""
    rows = member_filter(years(view, first_year, last_year), excluded, "exclude")
    return (
        rows.groupBy("driver_name")
        .agg(F.count(F.lit(1)).alias("races"),
             F.avg(F.col("grid") - F.col("finish_position")).alias("avg_position_gained"))
        .orderBy(F.col("avg_position_gained").desc_nulls_last(), F.col("driver_name").asc_nulls_last())
    )


def constructor_standings(view: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return (
        years(view, first_year, last_year)
        .groupBy("constructor_name").agg(F.sum("points").alias("total_points"))
        .orderBy(F.col("total_points").desc_nulls_last(), F.col("constructor_name").asc_nulls_last())
    )


def driver_standings(view: DataFrame, first_year: int = 2020, last_year: int = 2024, n: int = 15) -> DataFrame:
    top = top_names(years(view, first_year, last_year), F.sum("points"), n)
    return top.select("driver_name", F.col("_measure").alias("total_points"))


def kpi_totals(view: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    flagged = with_flags(years(view, first_year, last_year))
    return flagged.agg(
        F.coalesce(F.sum("is_dnf"), F.lit(0)).cast("bigint").alias("dnfs"),
        F.coalesce(F.sum("is_podium"), F.lit(0)).cast("bigint").alias("podiums"),
        F.sum("points").alias("total_points"),
        F.coalesce(F.sum("is_win"), F.lit(0)).cast("bigint").alias("wins"),
    )


def points_by_season(view: DataFrame, first_year: int = 2020, last_year: int = 2024,
                     excluded: Sequence[str] = ()) -> DataFrame:
    rows = member_filter(years(view, first_year, last_year), excluded, "exclude")
    return rows.groupBy("driver_name", "year").agg(F.sum("points").alias("points"))


def _retirements(view: DataFrame, by: str, total_name: str) -> DataFrame:
    rows = view.filter(F.col("status_category").isin(ACCIDENT, MECHANICAL_OTHER))
    counts = rows.groupBy(by, "status_category").agg(F.count(F.lit(1)).alias("dnfs"))
    # At most two rows per name reach each window partition.
    per_name = Window.partitionBy(by)
    return counts.withColumn(total_name, F.sum("dnfs").over(per_name)).orderBy(
        F.col(total_name).desc(), F.col(by).asc_nulls_last(), "status_category"
    )


def dnfs_by_driver(view: DataFrame, first_year: int = 2020, last_year: int = 2024,
                   names: Sequence[str] | None = None) -> DataFrame:
    rows = years(view, first_year, last_year)
    if names is not None:
        rows = member_filter(rows, names, "keep")
    return _retirements(rows, "driver_name", "driver_dnfs")


def dnfs_by_team(view: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return _retirements(years(view, first_year, last_year), "constructor_name", "team_dnfs")


def wins_vs_podiums(view: DataFrame, first_year: int = 2020, last_year: int = 2024, n: int = 12) -> DataFrame:
    flagged = with_flags(years(view, first_year, last_year))
    return (
        flagged.groupBy("driver_name")
        .agg(F.sum("is_win").cast("bigint").alias("wins"), F.sum("is_podium").cast("bigint").alias("podiums"))
        .orderBy(F.col("podiums").desc(), F.col("driver_name").asc_nulls_last())
        .limit(n)
    )


def season_leader(view: DataFrame, year: int = 2024) -> DataFrame:
    """The top name by points of a year; the year filter applies before ranking."""
    top = top_names(view.filter(F.col("year") == year), F.sum("points"), 1)
    return top.select("driver_name", F.col("_measure").alias("total_points"))


def season_leader_all_time_scope(view: DataFrame, year: int = 2024, n: int = 1) -> DataFrame:
    """Names ranked by all-time points, shown with their points in the chosen year."""
    top = top_names(view, F.sum("points"), n).select("driver_name", F.col("_measure").alias("all_time_points"))
    in_year = (
        keep_names(view.filter(F.col("year") == year), top)
        .groupBy("driver_name").agg(F.sum("points").alias("year_points"))
    )
    return F.broadcast(top).join(in_year, top["driver_name"].eqNullSafe(in_year["driver_name"])).select(
        top["driver_name"], "all_time_points", "year_points"
    )


def leader_highlight(view: DataFrame, year: int = 2024, leader: str | None = None) -> DataFrame:
    rows = view.filter(F.col("year") == year)
    totals = rows.groupBy("driver_name").agg(F.sum("points").alias("total_points"))
    if leader is None:
        first = season_leader(view, year).first()
        leader = None if first is None else first["driver_name"]
    is_leader = F.when(F.col("driver_name") == F.lit(leader), 1).otherwise(0) if leader is not None else F.lit(0)
    return totals.withColumn("is_leader", is_leader).orderBy(
        F.col("total_points").desc_nulls_last(), F.col("driver_name").asc_nulls_last()
    )


def fixed_max_winner(view: DataFrame) -> DataFrame:
    """Every row with the alphabetically last winner's name (code-point order).

    The caption is one scalar; it is computed by a global aggregate and
    attached as a literal, so no join or single-partition window is needed.
    """
    row = view.filter(F.col("finish_position") == 1).agg(F.max("driver_name").alias("caption")).first()
    caption = None if row is None else row["caption"]
    return view.select("result_id", F.lit(caption).cast("string").alias("caption"))


def grid_vs_finish(view: DataFrame, year: int = 2023, names: Sequence[str] = ()) -> DataFrame:
    rows = member_filter(view.filter(F.col("year") == year), names, "keep")
    return rows.select("result_id", "driver_name", "grid", "finish_position", F.col("grid").alias("diagonal"))


def grid_delta_distribution(view: DataFrame, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Box-plot figures of the places gained per driver name."""
    q = exact_quartiles(years(view, first_year, last_year), "driver_name", "grid_delta")
    return q.select(
        "driver_name", F.col("count").alias("starts"), F.col("min").cast("int").alias("min_delta"),
        "q1", "median", "q3", F.col("max").cast("int").alias("max_delta"),
    )


def top_names_of(view: DataFrame, n: int, first_year: int | None = None, last_year: int | None = None) -> list[str]:
    """The n top-scoring names as a Python list (n rows reach the driver)."""
    rows = view if first_year is None else years(view, first_year, last_year)
    return [r["driver_name"] for r in top_names(rows, F.sum("points"), n).collect() if r["driver_name"] is not None]
