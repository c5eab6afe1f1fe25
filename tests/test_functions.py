"""Scalar rules: null cleaning, lap-time parsing, status classes and the two rounding modes."""

import pytest
from pyspark.sql import functions as F

from paddock.functions import clean_text, lap_time_ms, parse_int, status_category, status_category_bi

LAP_CASES = [
    ("1:23.456", 83456), ("23.456", 23456), ("0:59.999", 59999),
    ("\\N", None), (None, None), ("", None), (" \\N ", None),
    ("1:34:50.616", None), ("1.5:20", None), ("1:", None), ("abc", None), ("1d", None), ("nan", None),
    ("+5.478", 5478), ("1:75", 135000), ("-1:30", -30000), ("1e2", 100000),
    ("inf", None), ("1_0", None), (" 1:14.911 ", 74911), ("0:103.690", 103690), ("\u00a01:10.5\u00a0", 70500),
]


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_lap_times(spark):
    df = one_column(spark, [c for c, _ in LAP_CASES])
    got = [r[0] for r in df.select(lap_time_ms("s")).collect()]
    assert got == [e for _, e in LAP_CASES]


CLEAN_CASES = [
    ("\\N", None), ("  \\N", None), ("\\N\u00a0", None), ("", None), ("   ", None), ("\u3000\t", None),
    ("a\\Nb", "a\\Nb"), ("\\n", "\\n"), (" padded ", " padded "), ("NA", "NA"), ("NULL", "NULL"),
    ("\\N\\N", "\\N\\N"), (None, None),
]


def test_clean_text(spark):
    df = one_column(spark, [c for c, _ in CLEAN_CASES])
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == [e for _, e in CLEAN_CASES]


def test_parse_int(spark):
    values = ["12", " 7 ", "+5", "-3", "12.5", "1e2", "\\N", "", "99999999999", "1 2"]
    got = [r[0] for r in one_column(spark, values).select(parse_int("s")).collect()]
    assert got == [12, 7, 5, -3, None, None, None, None, None, None]


STATUS_CASES = [
    ("Finished", "Finished", "Finished"), ("+1 Lap", "Finished", "Finished"), ("+12 Laps", "Finished", "Finished"),
    ("Collision damage", "Accident", "Accident"), ("Spun off", "Accident", "Accident"),
    ("Fatal accident", "Other", "Mechanical/Other"), ("107% Rule", "Other", "Mechanical/Other"),
    ("Engine", "Mechanical", "Mechanical/Other"), ("finished", "Mechanical", "Mechanical/Other"),
    ("1 Lap", "Mechanical", "Mechanical/Other"), ("Spun Off", "Mechanical", "Mechanical/Other"),
    ("Engine ", "Mechanical", "Mechanical/Other"), (None, "Mechanical", "Mechanical/Other"),
]


def test_status_classes(spark):
    df = one_column(spark, [s for s, _, _ in STATUS_CASES])
    got = [(r[0], r[1]) for r in df.select(status_category("s"), status_category_bi("s")).collect()]
    assert got == [(a, b) for _, a, b in STATUS_CASES]


def _python_lap_ms(text):
    """Plain-Python statement of the lap-time rule, for comparison with the Spark expression."""
    import re
    if text is None:
        return None
    t = text.strip()
    if t in ("", "\\N") or "_" in t or re.search(r"[^0-9+\-.:eE]", t):
        return None
    parts = t.split(":")
    try:
        if len(parts) == 2:
            if not re.fullmatch(r"[+-]?[0-9]+", parts[0]):
                return None
            value = (int(parts[0]) * 60 + float(parts[1])) * 1000
        elif len(parts) == 1:
            value = float(parts[0]) * 1000
        else:
            return None
    except ValueError:
        return None
    if value != value or value in (float("inf"), float("-inf")):
        return None
    ms = round(value)
    return ms if -2**31 <= ms < 2**31 else None


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
def test_lap_times_of_every_delivered_text(spark, delivery):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), delivery)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root().rstrip("/")), delivery)
    texts = spark.read.parquet(f"{folder}/results.parquet").select(F.col("fastestLapTime").alias("s"))
    for q in ("q1", "q2", "q3"):
        texts = texts.unionByName(spark.read.parquet(f"{folder}/qualifying.parquet").select(F.col(q).alias("s")))
    rows = texts.distinct().select("s", lap_time_ms("s").alias("ms")).collect()
    assert len(rows) > 100
    mismatches = [(r["s"], r["ms"], _python_lap_ms(r["s"])) for r in rows if r["ms"] != _python_lap_ms(r["s"])]
    assert mismatches == []


def test_fast_missing_test_equals_the_regex_rule(spark):
    import os
    from functools import reduce
    from pyspark.sql.types import StringType
    from paddock.functions.text import MISSING_PATTERN, WHITESPACE_CHARS, is_missing
    from paddock.sources.raw import RAW_TABLES, RawTables
    from tests.conftest import data_root
    raw = RawTables(spark, os.path.join(data_root(), "sf0.001"))
    cells = []
    for t in RAW_TABLES:
        df = raw[t]
        cells += [df.select(F.col(f.name).alias("s")) for f in df.schema.fields if isinstance(f.dataType, StringType)]
    crafted = [c + "\\N" + c for c in WHITESPACE_CHARS] + [c * 3 for c in WHITESPACE_CHARS] + ["\u200b", "\\N\u200b", "x\u00a0"]
    values = reduce(lambda a, b: a.unionByName(b), cells).unionByName(one_column(spark, crafted)).distinct()
    diff = values.filter(~is_missing("s").eqNullSafe(F.col("s").rlike(MISSING_PATTERN)))
    assert diff.count() == 0


def test_times_too_long_for_an_integer_are_missing(spark):
    texts = ["99999999999999999999:05.0", "9000000000000000000:1", "1e400", "1:05.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(lap_time_ms("t").alias("ms"))
    assert [r["ms"] for r in df.collect()] == [None, None, None, 65500]
