"""Type-aware conversions from raw columns to warehouse types.

A raw column may arrive typed (Parquet) or as text (CSV, or a text column of
the export).  These helpers pick the right conversion from the column's actual
type, so the same loaders run on either delivery format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from paddock.functions.text import (
    NUMBER_PATTERN,
    clean_text,
    parse_date,
    parse_decimal,
    parse_int,
    squeezed,
)


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def as_text(df: DataFrame, name: str) -> Column:
    """Cleaned text: NULL for blank or null-token cells, others untouched."""
    if _is_text(df, name):
        return clean_text(name)
    return F.col(name).cast("string")


def as_int(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_int(name)
    return F.col(name).try_cast(IntegerType())


def as_long(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        return parse_int(name, LongType())
    return F.col(name).try_cast(LongType())


def as_double(df: DataFrame, name: str) -> Column:
    if _is_text(df, name):
        t = squeezed(name)
        return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.col(name).try_cast("double")


def as_decimal(df: DataFrame, name: str, precision: int, scale: int) -> Column:
    if _is_text(df, name):
        return parse_decimal(name, precision, scale)
    return F.col(name).try_cast(DecimalType(precision, scale))


def as_date(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    if isinstance(dt, DateType):
        return F.col(name)
    if isinstance(dt, (TimestampType, TimestampNTZType)):
        return F.to_date(name)
    return parse_date(name)
