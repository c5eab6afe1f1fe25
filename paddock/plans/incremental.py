"""Merge a new delivery into the published warehouse by natural id.

Per table, the delivery is conformed exactly as a full load would, then
joined to the published rows on the natural id: a known id keeps its
surrogate key and takes the delivered values, a new id gets a key above the
table's current maximum (numbered by natural id), and ids that were not
delivered stay.  Dimensions merge first so the facts look up keys in the
merged dimensions.  The merged tables are validated and published together
through the store's commit log, so a merge that stops half-way publishes
nothing and can simply be run again.  Dimensions are staged before the facts
look up their keys, so they are keyed and merged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.keys import dense_keys
from paddock.plans import quality
from paddock.plans.warehouse import (
    FACT_QUALIFYING_COLUMNS,
    FACT_RESULT_COLUMNS,
    FACTS,
    NATURAL_IDS,
    SURROGATE_KEYS,
    TABLES,
    conform_circuits,
    conform_constructors,
    conform_drivers,
    conform_qualifying_rows,
    conform_races,
    conform_result_rows,
    conform_status,
    enrich_qualifying,
    enrich_results,
    fact_cuts,
)
from paddock.sources.raw import RawTables
from paddock.sources.store import Store

KEY_TYPES = {name: ("bigint" if name.startswith("fact_") else "int") for name in TABLES}


def merge_table(name: str, delivered: DataFrame, published: DataFrame | None,
                cuts: list[int] | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Return (merged table, one-row counts of inserted, updated and unchanged rows).

    Without published rows all are inserted, and there is nothing to count but the merged table.
    """
    nid, key = NATURAL_IDS[name], SURROGATE_KEYS[name]
    value_cols = [c for c in delivered.columns if c != nid]
    if published is None:
        return dense_keys(delivered, nid, key, KEY_TYPES[name], cuts=cuts), None
    old = published.select(key, nid, *[F.col(c).alias(f"_old_{c}") for c in value_cols])
    joined = delivered.join(old, nid, "left")
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in value_cols], F.lit(False))
    # New ids are numbered after the current maximum key (one scalar to the driver).
    top = int(published.agg(F.coalesce(F.max(key), F.lit(0)).alias("top")).first()["top"])
    fresh = dense_keys(joined.filter(F.col(key).isNull()).select(delivered.columns), nid, "_rank", "bigint")
    inserted = fresh.select((F.col("_rank") + F.lit(top)).cast(KEY_TYPES[name]).alias(key), *delivered.columns)
    updated = joined.filter(F.col(key).isNotNull()).select(key, *delivered.columns)
    kept = published.join(delivered.select(nid), nid, "left_anti").select(key, *delivered.columns)
    merged = kept.unionByName(updated).unionByName(inserted).select(published.columns)
    counts = joined.agg(
        F.count_if(F.col(key).isNull()).alias("inserted"),
        F.count_if(F.col(key).isNotNull() & changed).alias("updated"),
        F.count_if(F.col(key).isNotNull() & ~changed).alias("unchanged"),
    )
    return merged, counts


def incremental_load(raw: RawTables, store: Store) -> DataFrame:
    spark: SparkSession = raw.spark
    current = {name: store.read(name) for name in TABLES}
    counts: dict[str, DataFrame | None] = {}
    kept: list[DataFrame] = []

    def merge(name: str, delivered: DataFrame, cuts: list[int] | None = None) -> DataFrame:
        if name in FACTS and current[name] is not None:
            # Known, new and changed rows are each told apart from these, so they are joined once only.
            delivered = delivered.persist(StorageLevel.DISK_ONLY)
            kept.append(delivered)
        table, counts[name] = merge_table(name, delivered, current[name], cuts)
        return table

    def facts(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
        races, drivers, constructors = staged["dim_race"], staged["dim_driver"], staged["dim_constructor"]
        cuts = fact_cuts(raw) if any(current[name] is None for name in FACTS) else {}
        results = enrich_results(conform_result_rows(raw["results"]), races, drivers, constructors, staged["dim_status"])
        qualifying = enrich_qualifying(conform_qualifying_rows(raw["qualifying"]), races, drivers, constructors)
        return {
            name: merge(name, rows.select([c for c in columns if c != SURROGATE_KEYS[name]]), cuts.get(name))
            for name, rows, columns in (("fact_race_results", results, FACT_RESULT_COLUMNS),
                                        ("fact_qualifying", qualifying, FACT_QUALIFYING_COLUMNS))
        }

    dim_circuit = merge("dim_circuit", conform_circuits(raw["circuits"]))
    dimensions = {
        "dim_driver": merge("dim_driver", conform_drivers(raw["drivers"])),
        "dim_constructor": merge("dim_constructor", conform_constructors(raw["constructors"])),
        "dim_circuit": dim_circuit,
        "dim_status": merge("dim_status", conform_status(raw["status_codes"])),
        "dim_race": merge("dim_race", conform_races(raw["races"], dim_circuit)),
    }
    sources = conform_result_rows(raw["results"]).select("result_id", "points_source", "speed_source")
    try:
        staged = store.publish(dimensions, lambda s: quality.constraint_check(s, range_sources=sources), then=facts)
        report = [(name, *(counts[name].first() if counts[name] is not None else (staged[name].count(), 0, 0))) for name in TABLES]
    finally:
        for rows in kept:
            rows.unpersist()
    return spark.createDataFrame(report, "table_name string, inserted long, updated long, unchanged long")
