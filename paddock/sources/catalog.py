"""Publish the warehouse under lasting names in the session's catalog.

The seven tables are catalog tables over the files that the store publishes, and the dashboard
view is a stored query over those tables. Publishing again only moves the tables to the new
files, so the view shows the new rows at once. Names live as long as the catalog does: use a
shared metastore, or ``get_session(..., lasting_catalog=True)`` on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.functions.status import ACCIDENT, ACCIDENT_STATUSES, FINISHED, MECHANICAL_OTHER
from paddock.sources.store import Store

VIEW = "vw_main"


def _quoted(texts: list[str]) -> str:
    return ", ".join("'" + text.replace("'", "''") + "'" for text in texts)


def view_text(database: str) -> str:
    """The dashboard view as SQL over the catalog tables."""
    return f"""
SELECT f.result_id, concat(d.forename, ' ', d.surname) AS driver_name, d.nationality AS driver_nationality,
       c.name AS constructor_name, c.nationality AS constructor_nationality,
       k.name AS circuit_name, k.country AS circuit_country, r.year, r.round, r.race_date, r.name AS race_name,
       f.grid, f.position_order AS finish_position, CAST(f.points AS DOUBLE) AS points, f.laps, s.status,
       CASE WHEN s.status = '{FINISHED}' OR (startswith(s.status, '+') AND contains(s.status, 'Lap')) THEN '{FINISHED}'
            WHEN s.status IN ({_quoted(ACCIDENT_STATUSES)}) THEN '{ACCIDENT}'
            ELSE '{MECHANICAL_OTHER}' END AS status_category,
       CASE WHEN f.grid > 0 THEN f.grid - f.position_order END AS grid_delta, r.series_id
FROM {database}.fact_race_results f
JOIN {database}.dim_race r ON r.race_key = f.race_key
JOIN {database}.dim_driver d ON d.driver_key = f.driver_key
JOIN {database}.dim_constructor c ON c.constructor_key = f.constructor_key
JOIN {database}.dim_status s ON s.status_key = f.status_key
JOIN {database}.dim_circuit k ON k.circuit_key = r.circuit_key"""


def publish_catalog(spark: SparkSession, store: Store, tables: list[str], database: str = "default") -> None:
    """Point the named tables at their published versions, and create or replace the view."""
    versions = store.current_versions()
    for name in tables:
        table, path = f"{database}.{name}", store.table_path(name, versions[name])
        if spark.catalog.tableExists(table) and spark.table(table).schema == store.read(name).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{VIEW} AS {view_text(database)}")


def describe_catalog(spark: SparkSession, names: list[str], database: str = "default") -> DataFrame:
    """Kind, columns and rows of each name, as a session sees them that published nothing."""
    other = spark.newSession()
    rows = []
    for name in names:
        table = f"{database}.{name}"
        kind = "view" if other.catalog.getTable(table).tableType == "VIEW" else "table"
        count = other.sql(f"SELECT count(*) FROM {table}").first()[0]
        rows.append((name, kind, len(other.table(table).columns), count))
    return spark.createDataFrame(rows, "object_name string, kind string, columns int, row_count long")
