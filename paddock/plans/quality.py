"""Data-quality jobs: profiles, cleaning, sentinel rows, orphans and load constraints.

Each check is one aggregate per table (row-level rules are counted together
in a single scan and unpivoted afterwards), a grouped count for duplicate
keys, or an anti-join for references.  Only one row per rule ever reaches
the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from paddock.functions.text import clean_text
from paddock.sources.raw import RAW_TABLES, RawTables

NULL_TOKEN = "\\N"


def _is_null_cell(df: DataFrame, name: str) -> F.Column:
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------------ profiling

def null_profile_of(name: str, df: DataFrame) -> DataFrame:
    """Per column of one table: ordinal, simple type name, null cells (NaN counts) and row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(_is_null_cell(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    stack = ", ".join(
        f"{i + 1}, '{c}', '{df.schema[c].dataType.simpleString()}', n{i}" for i, c in enumerate(df.columns)
    )
    return counts.select(
        F.lit(name).alias("table_name"),
        F.expr(f"stack({len(df.columns)}, {stack}) as (ordinal, column_name, data_type, null_count)"),
        "row_count",
    ).select(
        "table_name", "column_name", F.col("ordinal").cast("int"), "data_type",
        F.col("null_count").cast("bigint"), "row_count",
    )


def null_profile(raw: RawTables, tables: list[str] = RAW_TABLES) -> DataFrame:
    return _union([null_profile_of(t, raw[t]) for t in tables])


# ------------------------------------------------------------------- cleaning

def clean_table(df: DataFrame) -> DataFrame:
    """Null every blank or null-token text cell; other cells and all types unchanged."""
    return df.select([
        clean_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def cleaning_summary_of(name: str, raw: DataFrame) -> DataFrame:
    """rows, columns, null cells before and after cleaning, in one pass over the raw table."""
    before = [F.count_if(_is_null_cell(raw, c)) for c in raw.columns]
    after_exprs = []
    for f in raw.schema.fields:
        if isinstance(f.dataType, StringType):
            after_exprs.append(F.count_if(clean_text(F.col(f"`{f.name}`")).isNull()))
        else:
            after_exprs.append(F.count_if(_is_null_cell(raw, f.name)))
    zero = F.lit(0).cast("bigint")
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        reduce(lambda a, b: a + b, before, zero).alias("nulls_before"),
        reduce(lambda a, b: a + b, after_exprs, zero).alias("nulls_after"),
    ).select(
        F.lit(name).alias("file"), "rows", F.lit(len(raw.columns)).cast("int").alias("columns"),
        F.col("nulls_before").cast("bigint"), F.col("nulls_after").cast("bigint"),
    )


# ---------------------------------------------------------------- sentinels

def sentinel_rows(results: DataFrame) -> DataFrame:
    """Rows where any cell, rendered as text, contains the null token anywhere."""
    hits = [F.coalesce(F.col(f"`{c}`").cast("string").contains(NULL_TOKEN), F.lit(False)) for c in results.columns]
    return results.filter(reduce(lambda a, b: a | b, hits))


# ------------------------------------------------------------------- orphans

# (child table, child column, parent table, parent column)
REFERENCES = [
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("results", "statusId", "status_codes", "statusId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("races", "circuitId", "circuits", "circuitId"),
]


def orphan_check(raw: RawTables) -> DataFrame:
    """Per reference: child rows whose value is NULL or has no parent, and the distinct missing values.

    Rows are counted per value before the join, so a value that very many rows share is one row there.
    """
    frames = []
    for child, col, parent, pcol in REFERENCES:
        values = raw[child].groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        parents = raw[parent].select(F.col(pcol).alias("_v")).distinct()
        orphans = values.join(parents, "_v", "left_anti")
        frames.append(orphans.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"), F.count("_v").alias("orphan_values"),
        ).select(
            F.lit(child).alias("child_table"), F.lit(col).alias("child_column"), F.lit(parent).alias("parent_table"),
            "orphan_rows", "orphan_values",
        ))
    return _union(frames)


# --------------------------------------------------------------- constraints

# Row-level rules per warehouse table: (rule, column, limit).  ``not_null``
# has no limit; ``length`` limits characters.
ROW_RULES: dict[str, list[tuple[str, str, int | None]]] = {
    "dim_driver": [
        ("not_null", "driver_id", None), ("not_null", "forename", None), ("not_null", "surname", None),
        ("length", "driver_ref", 100), ("length", "code", 10), ("length", "forename", 100),
        ("length", "surname", 100), ("length", "nationality", 100),
    ],
    "dim_constructor": [
        ("not_null", "constructor_id", None), ("not_null", "name", None),
        ("length", "constructor_ref", 100), ("length", "name", 150), ("length", "nationality", 100),
    ],
    "dim_circuit": [
        ("not_null", "circuit_id", None), ("not_null", "name", None),
        ("length", "circuit_ref", 100), ("length", "name", 150), ("length", "location", 150),
        ("length", "country", 100),
    ],
    "dim_status": [
        ("not_null", "status_id", None), ("not_null", "status", None), ("length", "status", 100),
    ],
    "dim_race": [
        ("not_null", "race_id", None), ("not_null", "year", None), ("not_null", "round", None),
        ("length", "name", 150),
    ],
    "fact_race_results": [
        ("not_null", "result_id", None), ("not_null", "race_key", None), ("not_null", "driver_key", None),
        ("not_null", "constructor_key", None), ("length", "time_text", 50),
        ("length", "fastest_lap_time_text", 20),
    ],
    "fact_qualifying": [
        ("not_null", "qualify_id", None), ("not_null", "race_key", None), ("not_null", "driver_key", None),
        ("not_null", "constructor_key", None), ("length", "q1_text", 20), ("length", "q2_text", 20),
        ("length", "q3_text", 20),
    ],
}

UNIQUE_IDS = {
    "dim_driver": "driver_id", "dim_constructor": "constructor_id", "dim_circuit": "circuit_id",
    "dim_status": "status_id", "dim_race": "race_id", "fact_race_results": "result_id",
    "fact_qualifying": "qualify_id",
}

# (table, key column, parent dimension)
KEY_REFERENCES = [
    ("dim_race", "circuit_key", "dim_circuit"),
    ("fact_race_results", "race_key", "dim_race"),
    ("fact_race_results", "driver_key", "dim_driver"),
    ("fact_race_results", "constructor_key", "dim_constructor"),
    ("fact_race_results", "status_key", "dim_status"),
    ("fact_qualifying", "race_key", "dim_race"),
    ("fact_qualifying", "driver_key", "dim_driver"),
    ("fact_qualifying", "constructor_key", "dim_constructor"),
]

# Values that did not fit their decimal type: (column, source column).
RANGE_RULES = [("points", "points_source"), ("fastest_lap_speed", "speed_source")]

VIOLATION_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("rule", StringType(), False),
    StructField("column_name", StringType(), False), StructField("violations", LongType(), False),
])


def _violation(table: str, rule: str, column: str, count: F.Column) -> list[F.Column]:
    return [F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            count.cast("bigint").alias("violations")]


def constraint_check(tables: dict[str, DataFrame], range_sources: DataFrame | None = None) -> DataFrame:
    """One row per (table, rule, column) that has violations; empty means the load may be published.

    ``range_sources`` carries ``result_id`` with the values before they were
    narrowed to decimals (``points_source``, ``speed_source``).
    """
    frames: list[DataFrame] = []
    for table, rules in ROW_RULES.items():
        if table not in tables:
            continue
        df = tables[table]
        exprs = []
        for i, (rule, column, limit) in enumerate(rules):
            cond = F.col(column).isNull() if rule == "not_null" else F.length(F.col(column)) > limit
            exprs.append(F.count_if(cond).alias(f"v{i}"))
        stack = ", ".join(f"'{table}', '{rule}', '{column}', v{i}" for i, (rule, column, _) in enumerate(rules))
        frames.append(df.agg(*exprs).select(
            F.expr(f"stack({len(rules)}, {stack}) as (table_name, rule, column_name, violations)")
        ).select("table_name", "rule", "column_name", F.col("violations").cast("bigint")))
        key = UNIQUE_IDS[table]
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") > 1))
        frames.append(dup.agg(*_violation(table, "unique", key, F.coalesce(F.sum("n"), F.lit(0)))))
    for table, key, parent in KEY_REFERENCES:
        if table not in tables or parent not in tables:
            continue
        parent_keys = tables[parent].select(key).distinct()
        # Rows are counted per key first, so the join sees each key once.
        children = tables[table].filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = children.join(parent_keys, key, "left_anti")
        frames.append(missing.agg(*_violation(table, "reference", key, F.coalesce(F.sum("n"), F.lit(0)))))
    if range_sources is not None and "fact_race_results" in tables:
        frames.append(range_violations(tables["fact_race_results"], range_sources))
    return _union(frames).filter(F.col("violations") > 0)


def range_violations(fact: DataFrame, sources: DataFrame) -> DataFrame:
    """Fact rows whose points or lap speed did not fit their decimal type.

    Source values that do not fit are counted first: normally there are none, and the
    facts are not read.  Otherwise their ids are looked up among the fact rows whose
    decimal is NULL.  Both sides are counted per id, so an id that repeats does not
    count its rows several times.
    """
    def unfit(column: str, source: str) -> F.Column:
        value = F.col(source)
        return value.isNotNull() & ~F.isnan(value) & value.try_cast(fact.schema[column].dataType).isNull()

    found = sources.agg(*[F.count_if(unfit(column, source)).alias(column) for column, source in RANGE_RULES]).first()
    frames = [empty_violations(fact.sparkSession)]
    for column, source in RANGE_RULES:
        if not found[column]:
            continue
        sent = sources.filter(unfit(column, source)).groupBy("result_id").agg(F.count(F.lit(1)).alias("_sent"))
        empty = fact.filter(F.col(column).isNull()).groupBy("result_id").agg(F.count(F.lit(1)).alias("_empty"))
        offending = F.coalesce(F.sum(F.least("_sent", "_empty")), F.lit(0))
        frames.append(empty.join(sent, "result_id").agg(*_violation("fact_race_results", "range", column, offending)))
    return _union(frames)


def empty_violations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], VIOLATION_SCHEMA)


# -------------------------------------------------------------- reconciliation

def row_counts(tables: dict[str, DataFrame], sources: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Rows of each output table next to the rows of the table it was built from.

    ``sources`` maps an output table to (source table name, source DataFrame);
    a fact is reconciled against its raw table, the extract against the fact.
    """
    frames = []
    for name, df in tables.items():
        source_name, source = sources[name]
        out = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("_k", F.lit(name))
        src = source.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("_k", F.lit(name))
        frames.append(out.join(src, "_k").select(
            F.col("_k").alias("table_name"), "row_count", F.lit(source_name).alias("source_table"), "source_rows",
        ))
    return _union(frames)
