"""Display names and name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def full_name(forename: Column | str, surname: Column | str) -> Column:
    """``forename surname``; NULL when either part is NULL (``concat`` propagates NULL)."""
    f = F.col(forename) if isinstance(forename, str) else forename
    s = F.col(surname) if isinstance(surname, str) else surname
    return F.concat(f, F.lit(" "), s)


def _name_key(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).casefold().split())


@pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Comparison key for a person's name: NFC, case-folded, trimmed, inner white space collapsed.

    Spark has no Unicode normalisation built in, so this one small helper runs
    as an Arrow-batched pandas UDF.
    """
    return names.map(_name_key, na_action="ignore")
