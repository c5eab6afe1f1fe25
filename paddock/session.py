"""A SparkSession configured for the jobs.

Adaptive execution re-plans joins and partition counts from measured sizes,
and splits skewed join partitions (the works team enters every race, so its
constructor id is a hot key).  The session time zone is pinned to UTC so
dates never shift.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "paddock", master: str | None = None, conf: dict[str, str] | None = None,
                lasting_catalog: bool = False) -> SparkSession:
    """A session with the defaults above.  With ``lasting_catalog`` table names outlive it (see ``sources.catalog``)."""
    builder = SparkSession.builder.appName(app_name)
    if lasting_catalog:
        builder = builder.enableHiveSupport()
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
