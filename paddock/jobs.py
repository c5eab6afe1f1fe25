"""Runnable jobs: each reads a delivery folder of raw tables and returns its result.

Every function takes ``(spark, raw_dir)`` plus keyword parameters with
defaults, so it can be scheduled as-is.  Jobs that publish (loads, the
feature store, the dashboard extract, exports) write to the session's store
(see ``paddock.sources.store``) and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.quantiles import approx_quartiles
from paddock.plans import analytics, careers, dashboards, features, odds, pace, quality, streaks, warehouse
from paddock.plans.warehouse import PublishedWarehouse, Warehouse
from paddock.sources import files
from paddock.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawTables
from paddock.sources.store import Store, can_write, output_root

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.of_delivery(RawTables(spark, raw_dir))


def _view(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.bi_view(_wh(spark, raw_dir))


# ------------------------------------------------------------- warehouse loads

def _publish_one(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish one table, aborting on a repeated natural id.

    Tables loaded one by one are kept apart from the warehouse, whose keys a
    merge may have assigned in another order: its facts always find their own
    drivers, teams and races.
    """
    def validate(staged):
        rules = quality.constraint_check({name: staged[name]})
        return rules.filter(F.col("rule") == "unique")
    return Store(spark, output_root(spark) + "/single_loads").publish({name: df}, validate)[name]


def _report_dropped(name: str, delivered: int, kept: int) -> None:
    if delivered > kept:
        log.warning("%s: %d rows dropped for an unknown race, driver or constructor", name, delivered - kept)


def load_dim_driver(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_driver", _wh(spark, raw_dir).dim_driver)


def load_dim_constructor(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_constructor", _wh(spark, raw_dir).dim_constructor)


def load_dim_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_circuit", _wh(spark, raw_dir).dim_circuit)


def load_dim_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_status", _wh(spark, raw_dir).dim_status)


def load_dim_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _publish_one(spark, "dim_race", _wh(spark, raw_dir).dim_race)


def load_fact_race_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    staged = _publish_one(spark, "fact_race_results", wh.fact_race_results())
    _report_dropped("fact_race_results", wh.raw["results"].count(), staged.count())
    return staged


def load_fact_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    staged = _publish_one(spark, "fact_qualifying", wh.fact_qualifying())
    _report_dropped("fact_qualifying", wh.raw["qualifying"].count(), staged.count())
    return staged


def full_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all seven tables, dimensions first, validate, publish them together, and report counts.

    Keys are recomputed from scratch, so a rerun on the same input gives
    identical tables.  A violation raises ``PublishError`` and leaves the
    published warehouse unchanged.
    """
    wh = Warehouse.from_raw(RawTables(spark, raw_dir))
    range_sources = _range_sources(wh)
    store = Store(spark)
    staged = store.publish(
        wh.dimensions(),
        validate=lambda s: quality.constraint_check(s, range_sources=range_sources),
        then=lambda s: wh.with_dimensions(s).facts(),
    )
    follow_published(spark, store)
    raw_counts = {"fact_race_results": wh.raw["results"].count(),
                  "fact_qualifying": wh.raw["qualifying"].count()}
    rows = []
    for name in warehouse.TABLES:
        n = staged[name].count()
        rows.append((name, n, raw_counts[name] - n if name in raw_counts else 0))
    return spark.createDataFrame(rows, "table_name string, row_count long, dropped_rows long")


def warehouse_catalog(spark: SparkSession, raw_dir: str, database: str = "default") -> DataFrame:
    """Load the warehouse and publish its tables and the dashboard view under lasting names."""
    from paddock.sources import catalog

    full_load(spark, raw_dir)
    catalog.publish_catalog(spark, Store(spark), warehouse.TABLES, database)
    return catalog.describe_catalog(spark, [*warehouse.TABLES, catalog.VIEW], database)


def _range_sources(wh: Warehouse) -> DataFrame:
    """Points and lap speed as delivered, before narrowing to decimals (no joins needed)."""
    return warehouse.conform_result_rows(wh.raw["results"]).select("result_id", "points_source", "speed_source")


def constraint_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every broken load rule of the conformed warehouse; empty means it may be published."""
    wh = _wh(spark, raw_dir)
    return quality.constraint_check(wh.tables(), range_sources=_range_sources(wh))


# ------------------------------------------------------------------ analytics

def cumulative_points(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.cumulative_points(_wh(spark, raw_dir))


def championship_progression(spark: SparkSession, raw_dir: str, year: int = 2023) -> DataFrame:
    return analytics.championship_progression(_wh(spark, raw_dir), year)


def constructor_reliability(spark: SparkSession, raw_dir: str, year: int = 2023) -> DataFrame:
    return analytics.constructor_reliability(_wh(spark, raw_dir), year)


def accident_rate(spark: SparkSession, raw_dir: str, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    return analytics.accident_rate(_wh(spark, raw_dir), first_year, last_year)


def avg_positions_gained(spark: SparkSession, raw_dir: str, year: int = 2023, min_races: int = 5) -> DataFrame:
    return analytics.avg_positions_gained(_wh(spark, raw_dir), year, min_races)


def overtaking_rank(spark: SparkSession, raw_dir: str, year: int = 2023, min_races: int = 5) -> DataFrame:
    return analytics.overtaking_rank(_wh(spark, raw_dir), year, min_races)


def rolling_form_report(spark: SparkSession, raw_dir: str, year: int = 2023, surname: str | None = None) -> DataFrame:
    return analytics.rolling_form_report(_wh(spark, raw_dir), year, surname)


def teammate_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.teammate_pairs(_wh(spark, raw_dir))


def teammate_head_to_head(spark: SparkSession, raw_dir: str, year: int = 2023) -> DataFrame:
    return analytics.teammate_head_to_head(_wh(spark, raw_dir), year)


def season_coverage(spark: SparkSession, raw_dir: str, min_year: int = 2023) -> DataFrame:
    return analytics.season_coverage(_wh(spark, raw_dir), min_year)


def season_standings(spark: SparkSession, raw_dir: str, year: int = 2024) -> DataFrame:
    return analytics.season_standings(_wh(spark, raw_dir), year)


def season_top_n(spark: SparkSession, raw_dir: str, year: int = 2024, n: int = 5) -> DataFrame:
    return analytics.season_top_n(_wh(spark, raw_dir), year, n)


def driver_history(spark: SparkSession, raw_dir: str, surname: str | None = None, n: int = 10) -> DataFrame:
    return analytics.driver_history(_wh(spark, raw_dir), surname, n)


def points_gap(spark: SparkSession, raw_dir: str, year: int = 2024) -> DataFrame:
    return analytics.points_gap(_wh(spark, raw_dir), year)


def season_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.season_summary(_wh(spark, raw_dir))


def constructor_season_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.constructor_season_scorecard(_wh(spark, raw_dir))


def driver_season_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.driver_season_scorecard(_wh(spark, raw_dir))


def result_streaks(spark: SparkSession, raw_dir: str, across_seasons: bool = True) -> DataFrame:
    """Longest runs of wins, podiums, points finishes and retirements per driver and series."""
    return streaks.result_streaks(_wh(spark, raw_dir), across_seasons)


def mechanical_survival(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each constructor's cars still without a mechanical failure, by laps."""
    return streaks.mechanical_survival(_wh(spark, raw_dir))


def driver_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All drivers on one scale, by their finishes against teammates."""
    from paddock.plans.ratings import driver_ratings as rate

    return rate(_wh(spark, raw_dir))


def teammate_links(spark: SparkSession, raw_dir: str, hub_driver_key: int | None = None) -> DataFrame:
    """Which drivers a chain of shared teammates connects, and over how many links."""
    from paddock.plans.teammates import teammate_links as links

    return links(_wh(spark, raw_dir), hub_driver_key)


def championship_odds(spark: SparkSession, raw_dir: str, year: int = 2024, after_round: int = 10) -> DataFrame:
    """Title chance of every driver after a round, drawing the races left from those held."""
    return odds.championship_odds(_wh(spark, raw_dir), year, after_round)


def year_range_figures(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """Drivers and typical lap speeds over a range of years, from stored season summaries."""
    from paddock.plans import season_summaries

    summaries = season_summaries.update_summaries(_wh(spark, raw_dir), Store(spark))
    return season_summaries.year_range_figures(summaries, first_year, last_year)


# ------------------------------------------------------------------- features

def results_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.results_base(_wh(spark, raw_dir)).select(features.BASE_COLUMNS).orderBy(
        "driver_key", "race_date", "result_id"
    )


def rolling_form(spark: SparkSession, raw_dir: str, window: int = 5) -> DataFrame:
    return features.rolling_form(_wh(spark, raw_dir), window)


def reliability_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.reliability_rate(_wh(spark, raw_dir))


def grid_delta_running_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.grid_delta_running_avg(_wh(spark, raw_dir))


def teammate_delta(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.teammate_delta(_wh(spark, raw_dir))


def teammate_delta_mean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.teammate_delta_mean(_wh(spark, raw_dir))


def latest_per_group(spark: SparkSession, raw_dir: str) -> DataFrame:
    return features.latest_per_group(_wh(spark, raw_dir))


def sorted_preview(spark: SparkSession, raw_dir: str, n: int = 5, end: str = "head") -> DataFrame:
    return features.sorted_preview(_wh(spark, raw_dir), n, end)


def feature_store(spark: SparkSession, raw_dir: str, window: int = 5) -> DataFrame:
    """Build the feature table and publish it as Parquet, replacing the earlier version."""
    table = features.feature_store(_wh(spark, raw_dir), window)
    return Store(spark).publish({"feature_store": table})["feature_store"]


def update_feature_store(spark: SparkSession, raw_dir: str, window: int = 5) -> DataFrame:
    """Rebuild only those seasons of the stored feature table that a delivery changes."""
    from paddock.plans.feature_update import update_features

    return update_features(_wh(spark, raw_dir), Store(spark), window)


def qualifying_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every qualifying entry with the driver's features as known before that day."""
    return features.qualifying_features(_wh(spark, raw_dir))


def podium_forecast(spark: SparkSession, raw_dir: str, test_year: int = 2024) -> DataFrame:
    """Podium chance of every entry of a year, learned from earlier seasons."""
    from paddock.plans.forecast import podium_forecast as forecast

    return forecast(_wh(spark, raw_dir), test_year)


# ----------------------------------------------------------------- dashboards

DASHBOARD_VIEW = "vw_dashboard"


def bi_view_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create or replace the dashboard view, and publish its typed extract.

    The view follows the warehouse: each later load points it at the tables published then.
    """
    wh = _wh(spark, raw_dir)
    dashboards.bi_view(wh).createOrReplaceTempView(DASHBOARD_VIEW)
    store = Store(spark)
    rows = dashboards.bi_view(wh, whole=True, gathered_by=store.partitioned["dashboard_extract"])
    return store.publish({"dashboard_extract": rows}, gathered=True)["dashboard_extract"]


def follow_published(spark: SparkSession, store: Store) -> None:
    """Point an existing dashboard view at the warehouse tables just published."""
    if spark.catalog.tableExists(DASHBOARD_VIEW):
        dashboards.bi_view(PublishedWarehouse(store)).createOrReplaceTempView(DASHBOARD_VIEW)


def bi_csv_export(spark: SparkSession, raw_dir: str, single_file: bool = False, path: str | None = None) -> DataFrame:
    """Export the extract as headered CSV (replacing the earlier export) and read it back typed.

    The export is written in parallel part files; ``single_file`` asks for one
    file, for tools that must open a single CSV.
    """
    target = path or output_root(spark) + "/exports/dashboard_extract_csv"
    files.write_csv(dashboards.bi_view(_wh(spark, raw_dir), whole=True), target, single_file=single_file)
    return files.read_csv(spark, target, dashboards.VIEW_SCHEMA_DDL)


def result_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.result_flags(_view(spark, raw_dir))


def slice_results(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                  constructor_name: str | None = None, max_finish: int | None = None) -> DataFrame:
    return dashboards.slice_results(_view(spark, raw_dir), first_year, last_year, constructor_name, max_finish)


def member_filter(spark: SparkSession, raw_dir: str, names: Sequence[str] | None = None,
                  mode: str = "keep") -> DataFrame:
    """Keep or exclude listed driver names; by default the five all-time top scorers."""
    view = _view(spark, raw_dir)
    if names is None:
        names = dashboards.top_names_of(view, 5)
    return dashboards.member_filter(view, names, mode).select("result_id", "driver_name", "year", "points")


def top_n_members(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024, n: int = 5,
                  candidates: Sequence[str] | None = None) -> DataFrame:
    return dashboards.top_n_members(_view(spark, raw_dir), first_year, last_year, n, candidates)


def top_driver_progression(spark: SparkSession, raw_dir: str, year: int = 2023, n: int = 5) -> DataFrame:
    return dashboards.top_driver_progression(_view(spark, raw_dir), year, n)


def failure_rate_heatmap(spark: SparkSession, raw_dir: str, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    return dashboards.failure_rate_heatmap(_view(spark, raw_dir), first_year, last_year)


def constructor_wins_podiums(spark: SparkSession, raw_dir: str, years: Sequence[int] = (2023,)) -> DataFrame:
    return dashboards.constructor_wins_podiums(_view(spark, raw_dir), years)


def constructor_finish_rate(spark: SparkSession, raw_dir: str, first_year: int = 2019, last_year: int = 2024) -> DataFrame:
    return dashboards.constructor_finish_rate(_view(spark, raw_dir), first_year, last_year)


def dashboard_avg_position_gained(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                                  excluded: Sequence[str] = ()) -> DataFrame:
    return dashboards.dashboard_avg_position_gained(_view(spark, raw_dir), first_year, last_year, excluded)


def constructor_standings(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return dashboards.constructor_standings(_view(spark, raw_dir), first_year, last_year)


def driver_standings(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                     n: int = 15) -> DataFrame:
    return dashboards.driver_standings(_view(spark, raw_dir), first_year, last_year, n)


def kpi_totals(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return dashboards.kpi_totals(_view(spark, raw_dir), first_year, last_year)


def points_by_season(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                     excluded: Sequence[str] = ()) -> DataFrame:
    return dashboards.points_by_season(_view(spark, raw_dir), first_year, last_year, excluded)


def dnfs_by_driver(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                   names: Sequence[str] | None = None) -> DataFrame:
    return dashboards.dnfs_by_driver(_view(spark, raw_dir), first_year, last_year, names)


def dnfs_by_team(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return dashboards.dnfs_by_team(_view(spark, raw_dir), first_year, last_year)


def wins_vs_podiums(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                    n: int = 12) -> DataFrame:
    return dashboards.wins_vs_podiums(_view(spark, raw_dir), first_year, last_year, n)


def season_leader(spark: SparkSession, raw_dir: str, year: int = 2024) -> DataFrame:
    return dashboards.season_leader(_view(spark, raw_dir), year)


def season_leader_all_time_scope(spark: SparkSession, raw_dir: str, year: int = 2024, n: int = 1) -> DataFrame:
    return dashboards.season_leader_all_time_scope(_view(spark, raw_dir), year, n)


def leader_highlight(spark: SparkSession, raw_dir: str, year: int = 2024, leader: str | None = None) -> DataFrame:
    return dashboards.leader_highlight(_view(spark, raw_dir), year, leader)


def fixed_max_winner(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dashboards.fixed_max_winner(_view(spark, raw_dir))


def grid_vs_finish(spark: SparkSession, raw_dir: str, year: int = 2023, names: Sequence[str] | None = None) -> DataFrame:
    """Grid against finish for chosen names; by default the year's three top scorers."""
    view = _view(spark, raw_dir)
    if names is None:
        names = dashboards.top_names_of(view, 3, year, year)
    return dashboards.grid_vs_finish(view, year, names)


def grid_delta_distribution(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    return dashboards.grid_delta_distribution(_view(spark, raw_dir), first_year, last_year)


def grid_delta_quantiles_approx(spark: SparkSession, raw_dir: str, first_year: int = 2020, last_year: int = 2024,
                                accuracy: int = 10_000) -> DataFrame:
    rows = dashboards.years(_view(spark, raw_dir), first_year, last_year)
    q = approx_quartiles(rows, "driver_name", "grid_delta", accuracy)
    return q.select(
        "driver_name", F.col("count").alias("starts"), F.col("min").cast("int").alias("min_delta"),
        F.col("q1").cast("int"), F.col("median").cast("int"), F.col("q3").cast("int"),
        F.col("max").cast("int").alias("max_delta"),
    )


# --------------------------------------------------------- profiling, cleaning

def status_classes(spark: SparkSession, raw_dir: str) -> DataFrame:
    from paddock.functions.status import status_category, status_category_bi
    dim = _wh(spark, raw_dir).dim_status
    return dim.select("status_id", "status", status_category("status").alias("status_category"),
                      status_category_bi("status").alias("status_category_bi"))


def null_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.null_profile(RawTables(spark, raw_dir))


def sentinel_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.sentinel_rows(RawTables(spark, raw_dir)["results"])


def orphan_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.orphan_check(RawTables(spark, raw_dir))


def clean_raw_tables(spark: SparkSession, raw_dir: str, out_dir: str | None = None,
                     tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Write every raw table cleaned, under its own name, and report null counts per table."""
    target = out_dir or output_root(spark) + "/cleaned"
    return files.clean_raw_tables(RawTables(spark, raw_dir), target, tables)


def raw_manifest(spark: SparkSession, raw_dir: str, dataset: str = "race-history", out_dir: str | None = None,
                 tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Describe each raw table, and write the manifest as one JSON document beside the tables.

    A delivery that must not be written to gets its manifest in the store instead.
    """
    target = out_dir or (raw_dir if can_write(spark, raw_dir) else f"{output_root(spark)}/manifests/{dataset}")
    return files.raw_manifest(RawTables(spark, raw_dir), dataset, target, tables)


def driver_career_enrichment(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = _wh(spark, raw_dir)
    return careers.driver_career_enrichment(wh.dim_driver, wh.raw["driver_careers"])


def career_source_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career figures of matched drivers against the totals of their race results."""
    return careers.career_source_audit(_wh(spark, raw_dir))


def career_link_candidates(spark: SparkSession, raw_dir: str, max_distance: int = 3) -> DataFrame:
    """Drivers whom misspelled career names may mean, linked where both fit only each other."""
    from paddock.plans.career_links import career_link_candidates as candidates

    wh = _wh(spark, raw_dir)
    return candidates(wh.dim_driver, wh.raw["driver_careers"], max_distance)


def csv_delivery_import(spark: SparkSession, csv_dir: str, out_dir: str | None = None, line_breaks: bool = True,
                        tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Turn headered CSV exports into cleaned tables ready for the load; rows, columns and nulls of each.

    ``<csv_dir>/<table>.csv`` is one file or a folder of several. ``line_breaks=False`` reads
    large files in parallel and is for exports whose fields hold no line breaks.
    """
    target = out_dir or output_root(spark) + "/imported"
    summary = files.csv_to_parquet(spark, csv_dir, target, tables, RAW_SCHEMAS, line_breaks)
    return summary.select("file", "rows", "columns", F.col("nulls_after").alias("nulls"))


# ------------------------------------------------------------------ streaming

def results_stream_ingest(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the delivery's result files into the results table (quarantining unknown keys).

    Output and checkpoint are kept per source, so running again resumes the
    same stream: nothing is processed twice.
    """
    from paddock.streaming import results as stream

    raw = RawTables(spark, raw_dir)
    source = raw.path("results")
    target, checkpoint = stream.stream_locations(spark, "results_ingest", source)
    stream.ingest_results(spark, source, raw["races"], raw["drivers"], raw["constructors"], target, checkpoint,
                          max_files_per_trigger)
    return stream.read_ingested(spark, target)


def standings_stream(spark: SparkSession, raw_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep season standings per driver up to date from the streamed result files; returns the current state."""
    from paddock.streaming import results as stream

    raw = RawTables(spark, raw_dir)
    source = raw.path("results")
    target, checkpoint = stream.stream_locations(spark, "standings", source)
    stream.run_standings(spark, source, raw["races"], raw["drivers"], target, checkpoint, max_files_per_trigger)
    return stream.current_standings(spark, target)


# ------------------------------------------------------- composite and export

def jdbc_roundtrip(spark: SparkSession, raw_dir: str, url: str | None = None, rows_per_range: int = 100_000,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Copy the seven warehouse tables to a relational database and read them back in key ranges.

    The tables are staged to Parquet under the checkpoint folder first (a
    lineage cut), so the written rows and the rows compared against are the
    same materialised data.
    """
    from paddock.sources.jdbc import roundtrip
    from paddock.sources.store import checkpoint_root

    staged = Store(spark, checkpoint_root(spark) + "/jdbc_staging").publish(_wh(spark, raw_dir).tables())
    tables = {name: (staged[name], warehouse.SURROGATE_KEYS[name]) for name in warehouse.TABLES}
    return roundtrip(spark, tables, url, rows_per_range, properties)


def incremental_load(spark: SparkSession, raw_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the delivery into the published warehouse by natural id; report inserted, updated, unchanged."""
    from paddock.plans.incremental import incremental_load as merge

    store = Store(spark, store_root)
    report = merge(RawTables(spark, raw_dir), store)
    follow_published(spark, store)
    return report


def sql_analytics_suite(spark: SparkSession, raw_dir: str, year: int = 2023, surname: str | None = None,
                        min_races: int = 5, publish_first: bool = True) -> DataFrame:
    """Run the five stored analytical SQL texts over the published warehouse as one reporting job.

    With ``publish_first`` the delivery is loaded and published before the
    reports run; otherwise the currently published warehouse is used.
    """
    from paddock.plans.refresh import run_suite

    if publish_first:
        full_load(spark, raw_dir)
    if surname is None:
        # The tables just loaded hold the delivery; it need not be conformed again.
        loaded = PublishedWarehouse(Store(spark)) if publish_first else _wh(spark, raw_dir)
        surname = analytics.most_common_surname(loaded, year)
    params = {"year": year, "surname": surname, "min_races": min_races}
    return run_suite(spark, Store(spark), params, output_root(spark) + "/reports")


def dashboard_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the extract once and rebuild every dashboard tile from it, so all tiles agree."""
    from paddock.plans.refresh import refresh_dashboards

    extract = bi_view_extract(spark, raw_dir)
    return refresh_dashboards(extract, Store(spark, output_root(spark) + "/dashboards"))


def end_to_end_refresh(spark: SparkSession, raw_dir: str, run_id: str | None = None,
                       dataset: str = "race-history") -> DataFrame:
    """Manifest, cleaning, full load, feature store, extract and CSV, as one restartable run.

    Every finished step is logged under the run's folder.  After a stop, running
    again resumes at the first unfinished step; after a finished run a new one
    begins.  ``run_id`` names a run explicitly.  The load and
    everything after it read the cleaned tables.
    """
    from paddock.plans.refresh import run_steps, unfinished_run

    run_id = run_id or unfinished_run(spark, f"{output_root(spark)}/runs", raw_dir, last_step="csv")
    run_dir = f"{output_root(spark)}/runs/{run_id}"
    cleaned = f"{run_dir}/cleaned"
    steps = [
        ("manifest", lambda: raw_manifest(spark, raw_dir, dataset, f"{run_dir}/manifest").count()),
        ("clean", lambda: clean_raw_tables(spark, raw_dir, cleaned).count()),
        ("full_load", lambda: full_load(spark, cleaned).count()),
        ("feature_store", lambda: feature_store(spark, cleaned).count()),
        ("extract", lambda: bi_view_extract(spark, cleaned).count()),
        ("csv", lambda: bi_csv_export(spark, cleaned, path=f"{run_dir}/dashboard_extract_csv").count()),
    ]
    return run_steps(spark, run_dir, steps)


# --------------------------------------------------------- reconciliation etc.

def row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of each warehouse table and of the extract, next to the rows they were built from."""
    wh = _wh(spark, raw_dir)
    tables = wh.tables()
    tables["dashboard_extract"] = dashboards.bi_view(wh)
    sources = {
        "dim_driver": ("drivers", wh.raw["drivers"]),
        "dim_constructor": ("constructors", wh.raw["constructors"]),
        "dim_circuit": ("circuits", wh.raw["circuits"]),
        "dim_status": ("status_codes", wh.raw["status_codes"]),
        "dim_race": ("races", wh.raw["races"]),
        "fact_race_results": ("results", wh.raw["results"]),
        "fact_qualifying": ("qualifying", wh.raw["qualifying"]),
        "dashboard_extract": ("fact_race_results", tables["fact_race_results"]),
    }
    return quality.row_counts(tables, sources)


def pit_stop_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stops, total, mean and longest stop time per driver and race, copies counted once."""
    from paddock.plans.pit_stops import pit_stop_summary as summary

    raw = RawTables(spark, raw_dir)
    return summary(raw["pit_stops"], raw["races"])


def qualifying_to_finish(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.qualifying_to_finish(_wh(spark, raw_dir))


def fastest_lap_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fastest race lap per circuit and season, with the driver who holds it."""
    return pace.fastest_lap_records(_wh(spark, raw_dir))


def pit_stop_team_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number of pit stops and their median time per constructor and season."""
    return pace.pit_stop_team_season(_wh(spark, raw_dir))


def qualifying_vs_race_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean gaps to the fastest of the field in qualifying and in the race, per driver and season."""
    return pace.qualifying_vs_race_pace(_wh(spark, raw_dir))
