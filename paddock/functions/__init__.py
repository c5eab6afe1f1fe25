"""Column builders shared by the jobs: text cleaning, parsing, status classes, rounding."""

from paddock.functions.text import (
    MISSING_PATTERN,
    WHITESPACE,
    clean_text,
    parse_date,
    parse_decimal,
    parse_int,
    trim_ws,
    squeezed,
    is_missing,
)
from paddock.functions.laptime import lap_time_ms
from paddock.functions.status import (
    ACCIDENT_STATUSES,
    OTHER_STATUSES,
    status_category,
    status_category_bi,
)
from paddock.functions.names import full_name

__all__ = [
    "ACCIDENT_STATUSES",
    "MISSING_PATTERN",
    "OTHER_STATUSES",
    "WHITESPACE",
    "clean_text",
    "full_name",
    "lap_time_ms",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "status_category",
    "status_category_bi",
    "trim_ws",
    "squeezed",
    "is_missing",
]
