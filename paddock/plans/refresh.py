"""Composite jobs: the stored-SQL reporting suite, the dashboard refresh, and the end-to-end run."""

from __future__ import annotations

import datetime as _dt
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from paddock.functions.status import status_category, status_category_bi
from paddock.plans import dashboards
from paddock.plans.warehouse import TABLES
from paddock.sources.store import Store, path_exists

SUITE_DIR = Path(__file__).parent / "suite"
SUITE = ["championship_progression", "constructor_reliability", "overtaking_rank", "rolling_form_report",
         "teammate_head_to_head"]


def suite_text(name: str) -> str:
    return (SUITE_DIR / f"{name}.sql").read_text()


def register_published(spark: SparkSession, store: Store) -> None:
    """Expose the published warehouse tables as temporary views, plus the status classes."""
    for name in TABLES:
        table = store.read(name)
        if table is None:
            raise RuntimeError(f"{name} has not been published under {store.root}")
        table.createOrReplaceTempView(name)
    store.read("dim_status").select(
        "status_key", "status_id", "status",
        status_category("status").alias("status_category"),
        status_category_bi("status").alias("status_category_bi"),
    ).createOrReplaceTempView("status_classes")


def run_suite(spark: SparkSession, store: Store, params: dict, target: str) -> DataFrame:
    """Run the stored query texts with named parameters; write each report and list the row counts."""
    register_published(spark, store)
    rows = []
    for name in SUITE:
        text = suite_text(name)
        args = {k: v for k, v in params.items() if f":{k}" in text}
        report = spark.sql(text, args=args)
        report.write.mode("overwrite").parquet(f"{target}/{name}")
        rows.append((name, spark.read.parquet(f"{target}/{name}").count()))
    return spark.createDataFrame(rows, "query_name string, row_count long")


# ------------------------------------------------------------------ dashboards

def dashboard_tiles(extract: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard query, all computed from one shared extract."""
    return {
        "top_driver_progression": dashboards.top_driver_progression(extract),
        "failure_rate_heatmap": dashboards.failure_rate_heatmap(extract),
        "constructor_wins_podiums": dashboards.constructor_wins_podiums(extract),
        "constructor_finish_rate": dashboards.constructor_finish_rate(extract),
        "dashboard_avg_position_gained": dashboards.dashboard_avg_position_gained(extract),
        "constructor_standings": dashboards.constructor_standings(extract),
        "driver_standings": dashboards.driver_standings(extract),
        "kpi_totals": dashboards.kpi_totals(extract),
        "points_by_season": dashboards.points_by_season(extract),
        "dnfs_by_driver": dashboards.dnfs_by_driver(extract),
        "dnfs_by_team": dashboards.dnfs_by_team(extract),
        "wins_vs_podiums": dashboards.wins_vs_podiums(extract),
        "season_leader": dashboards.season_leader(extract),
        "season_leader_all_time_scope": dashboards.season_leader_all_time_scope(extract),
        "leader_highlight": dashboards.leader_highlight(extract),
        "fixed_max_winner": dashboards.fixed_max_winner(extract),
        "grid_vs_finish": dashboards.grid_vs_finish(extract, 2023, dashboards.top_names_of(extract, 3, 2023, 2023)),
        "grid_delta_distribution": dashboards.grid_delta_distribution(extract),
    }


def refresh_dashboards(extract: DataFrame, store: Store) -> DataFrame:
    """Publish every tile from the same extract in one commit, and list their row counts.

    Each tile reads the extract itself, which is stored by year, so it reads only its years.
    """
    staged = store.publish(dashboard_tiles(extract))
    rows = [(name, tile.count()) for name, tile in staged.items()]
    return extract.sparkSession.createDataFrame(rows, "tile string, row_count long")


# ------------------------------------------------------------------ end to end

STEP_SCHEMA = StructType([
    StructField("step", StringType(), False), StructField("finished_at", StringType(), False),
])


class RunLog:
    """Finished steps of one run, kept as an append-only log beside the run's outputs."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.path = f"{run_dir}/_steps"

    def finished(self) -> set[str]:
        if not path_exists(self.spark, self.path):
            return set()
        return {r["step"] for r in self.spark.read.schema(STEP_SCHEMA).json(self.path).select("step").collect()}

    def mark(self, step: str) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).isoformat()
        self.spark.createDataFrame([(step, now)], STEP_SCHEMA).coalesce(1).write.mode("append").json(self.path)


def unfinished_run(spark: SparkSession, runs_dir: str, source: str, last_step: str) -> str:
    """Name of the run of a delivery to go on with: its latest one if that stopped early, else a new one."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    number = 1
    while path_exists(spark, f"{runs_dir}/{tag}-{number + 1}/_steps"):
        number += 1
    if last_step in RunLog(spark, f"{runs_dir}/{tag}-{number}").finished():
        number += 1
    return f"{tag}-{number}"


def run_steps(spark: SparkSession, run_dir: str, steps: list[tuple[str, object]]) -> DataFrame:
    """Run steps in order, skipping those a previous attempt of the same run finished."""
    log = RunLog(spark, run_dir)
    done = log.finished()
    rows = []
    for name, action in steps:
        if name in done:
            rows.append((name, "skipped"))
            continue
        action()
        log.mark(name)
        rows.append((name, "done"))
    return spark.createDataFrame(rows, "step string, status string")
