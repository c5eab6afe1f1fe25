"""Null-token cleaning and strict text parsing.

The raw exports write a missing value as the token ``\\N``, sometimes padded
with spaces or a non-breaking space, or as a cell that is empty or only white
space.  Such a cell becomes SQL NULL; every other cell is kept byte for byte.
Numbers and dates hidden in text are parsed strictly: anything that is not an
integer (or decimal, or ``YYYY-MM-DD`` date) becomes NULL instead of failing
the job, which Spark's ANSI casts would otherwise do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Unicode White_Space: the separator categories (spaces, including the
# non-breaking space, line and paragraph separators), tab to carriage return,
# and next-line.  Java's plain \s misses the non-breaking space.
WHITESPACE = r"[\p{Z}\x{0009}-\x{000D}\x{0085}]"

# A whole cell that is blank or exactly \N once surrounding white space is ignored
# (the rule as a regular expression; ``is_missing`` is the equivalent fast form).
MISSING_PATTERN = "^" + WHITESPACE + r"*(\\N)?" + WHITESPACE + "*$"

# The same white space as literal characters, for ``trim``: tab to carriage
# return, space, next-line, no-break space, Ogham space mark, en quad to hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeezed(c: Column | str) -> Column:
    """The text without surrounding white space.

    This is the hot path of every load: a trim looks at the ends of a cell only,
    where a regular expression or a character map goes through all of it.  Inner
    white space stays, which no number, date or lap-time format accepts.
    """
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def is_missing(c: Column | str) -> Column:
    """True when the cell is blank or exactly the null token, ignoring surrounding white space."""
    return squeezed(c).isin("", "\\N")


def clean_text(c: Column | str) -> Column:
    """NULL when the cell is blank or the null token, else the cell unchanged."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def trim_ws(c: Column | str) -> Column:
    """Strip surrounding Unicode white space (Spark's trim only strips spaces)."""
    return F.regexp_replace(_col(c), "^" + WHITESPACE + "+|" + WHITESPACE + "+$", "")


def _parsed(c: Column | str, pattern: str, to: DataType) -> Column:
    t = squeezed(c)
    return F.when(t.rlike(pattern), t.try_cast(to))


def parse_int(c: Column | str, to: DataType = IntegerType()) -> Column:
    """The integer written in the text; NULL when missing, not an integer or out of range.

    Spark's strict ``try_cast`` to int accepts exactly an optionally signed
    run of ASCII digits that fits, so no pattern check is needed.  Missing cells
    never reach it: it raises and catches an error for each text that it refuses,
    and null tokens can be most of a column.
    """
    t = squeezed(c)
    return F.when(~t.isin("", "\\N"), t.try_cast(to))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """The number written in the text as a decimal; NULL when missing, not a number or too wide."""
    return _parsed(c, NUMBER_PATTERN, DecimalType(precision, scale))


def parse_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; NULL when missing or not a valid calendar date."""
    t = squeezed(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
