"""Lap and session times as integer milliseconds.

``M:SS.mmm`` gives ``(M * 60 + SS.mmm) * 1000`` with ``M`` an optionally
signed integer; a bare ``SS.mmm`` gives ``SS.mmm * 1000``.  Seconds may exceed
59 and may carry a sign or an exponent.  The result is rounded half to even.
Times too long for an integer, two colons, letters, ``inf``, ``nan`` and digit separators give NULL; a regex
guard runs first because Spark's casts accept forms such as ``1d`` or ``inf``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from paddock.functions.text import squeezed

_SECONDS = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
MINUTES_SECONDS_PATTERN = r"^[+-]?[0-9]+:" + _SECONDS + r"$"
SECONDS_PATTERN = r"^" + _SECONDS + r"$"


def lap_time_ms(c: Column | str) -> Column:
    """Parse a lap-time text column into integer milliseconds (NULL when malformed)."""
    t = squeezed(c)
    minutes, seconds = F.substring_index(t, ":", 1), F.substring_index(t, ":", -1)
    with_minutes = (minutes.try_cast("double") * 60 + seconds.try_cast("double")) * 1000
    plain = t.try_cast("double") * 1000
    ms = F.when(t.rlike(MINUTES_SECONDS_PATTERN), with_minutes).when(t.rlike(SECONDS_PATTERN), plain)
    return F.rint(ms).try_cast(IntegerType())
