"""Sorted previews: the first or last n rows in a given order.

Both ends run as a top-n (``orderBy().limit(n)``): each partition keeps its
n best rows and only those are merged, so no full sort of the input is
needed.  The last n are the first n of the reversed order, presented in the
requested order again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(keys: Sequence[tuple[str, bool]], reverse: bool = False) -> list[Column]:
    cols = []
    for name, ascending in keys:
        up = ascending != reverse
        # NULLs go last in ascending order and first in descending order, so
        # reversing an order reverses the NULLs too.
        cols.append(F.col(name).asc_nulls_last() if up else F.col(name).desc_nulls_first())
    return cols


def sorted_rows(df: DataFrame, keys: Sequence[tuple[str, bool]], n: int | None = None,
                end: str = "head") -> DataFrame:
    """Rows ordered by ``keys`` ((column, ascending) pairs); with ``n``, only the first or last n."""
    if end not in ("head", "tail"):
        raise ValueError("end must be 'head' or 'tail'")
    if n is None:
        return df.orderBy(*_order(keys))
    if end == "head":
        return df.orderBy(*_order(keys)).limit(n)
    return df.orderBy(*_order(keys, reverse=True)).limit(n).orderBy(*_order(keys))
