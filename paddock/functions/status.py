"""Finishing-status classes.

Two schemes coexist and must not be merged.  The analytical scheme has four
classes (Finished, Accident, Other, Mechanical); the dashboard scheme folds
Other into Mechanical so it has three (Finished, Accident, Mechanical/Other).
Matching is case-sensitive on the exact text and the first rule that matches
wins, so ``Spun Off``, ``finished`` and ``Engine `` (trailing space) are all
Mechanical, as is a NULL status.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts classed as accidents (exact, case-sensitive).
ACCIDENT_STATUSES = ["Accident", "Collision", "Spun off", "Collision damage"]

# Status texts classed as "Other": rule breaches, non-starts and driver health.
# "Fatal accident" is deliberately here, not among the accidents.
OTHER_STATUSES = [
    "Disqualified", "Excluded", "Did not qualify", "Did not prequalify", "Not classified",
    "Withdrew", "Not restarted", "Underweight", "Safety concerns", "107% Rule", "Safety",
    "Injured", "Injury", "Fatal accident", "Eye injury", "Driver unwell", "Illness", "Physical",
]

FINISHED, ACCIDENT, OTHER, MECHANICAL = "Finished", "Accident", "Other", "Mechanical"
MECHANICAL_OTHER = "Mechanical/Other"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_category(c: Column | str) -> Column:
    """Four-class analytical scheme."""
    s = _col(c)
    finished = (s == FINISHED) | (s.startswith("+") & s.contains("Lap"))
    return (
        F.when(finished, F.lit(FINISHED))
        .when(s.isin(ACCIDENT_STATUSES), F.lit(ACCIDENT))
        .when(s.isin(OTHER_STATUSES), F.lit(OTHER))
        .otherwise(F.lit(MECHANICAL))
    )


def status_category_bi(c: Column | str) -> Column:
    """Three-class dashboard scheme: Finished, Accident, Mechanical/Other."""
    cat = status_category(c)
    return F.when(cat.isin(FINISHED, ACCIDENT), cat).otherwise(F.lit(MECHANICAL_OTHER))
