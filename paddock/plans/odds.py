"""Title chances of a season that is still under way.

Every race left is taken to turn out like one of the races already held, drawn with equal
chance. A season's draws need only its own few races, so seasons are simulated side by side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse

SEASON = ["series_id", "year"]

#: Draws of a season. The standard error of a chance is at most 0.5 / sqrt(draws): 0.0035.
DRAWS = 20_000
#: Draws held at once.
DRAWS_AT_ONCE = 2_000

_CHANCES = "series_id long, year int, driver_key int, cents long, races_left long, title_probability double"


def title_chances(points: np.ndarray, races_left: int, draws: int, rng: np.random.Generator) -> np.ndarray:
    """Each driver's chance of the highest final total; tied drivers share a title.

    `points` holds one row per held race and one column per driver, in whole units.
    """
    races = len(points)
    if races_left == 0:
        draws = 1
    titles = np.zeros(points.shape[1])
    for start in range(0, draws, DRAWS_AT_ONCE):
        size = min(DRAWS_AT_ONCE, draws - start)
        times = rng.multinomial(races_left, np.full(races, 1 / races), size) + 1
        totals = times @ points
        best = totals == totals.max(axis=1, keepdims=True)
        titles += (best / best.sum(axis=1, keepdims=True)).sum(axis=0)
    return titles / titles.sum()


def _simulate(draws: int, seed: int):
    def season(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot_table(index="race_key", columns="driver_key", values="cents", aggfunc="sum", fill_value=0)
        series, year, left = int(rows["series_id"].iloc[0]), int(rows["year"].iloc[0]), int(rows["races_left"].iloc[0])
        points = table.to_numpy(np.int64)
        rng = np.random.default_rng([seed, series & (2**63 - 1), year & (2**31 - 1)])
        return pd.DataFrame({
            "series_id": series, "year": year, "driver_key": table.columns.to_numpy(), "cents": points.sum(axis=0),
            "races_left": left, "title_probability": title_chances(points, left, draws, rng),
        })

    return season


def championship_odds(wh: Warehouse, year: int = 2024, after_round: int = 10, draws: int = DRAWS, seed: int = 1) -> DataFrame:
    """Per season of a year and driver of its held races: points so far, races left, title chance.

    A race is held when its round is at most `after_round` and it has results. Equal seeds give
    equal chances. A driver who missed a race scored nothing in it, and neither do null points.
    """
    held = wh.results().where((F.col("year") == year) & (F.col("round") <= after_round))
    cents = F.coalesce(F.sum(F.col("points") * 100), F.lit(0)).cast("long").alias("cents")
    per_race = held.groupBy(*SEASON, "race_key", "driver_key").agg(cents)
    left = wh.dim_race.where((F.col("year") == year) & (F.col("round") > after_round)).groupBy(*SEASON).agg(F.count(F.lit(1)).alias("races_left"))
    seasons = per_race.join(left, SEASON, "left").fillna(0, ["races_left"])
    chances = seasons.groupBy(*SEASON).applyInPandas(_simulate(draws, seed), _CHANCES)
    return chances.join(wh.dim_driver, "driver_key").select(
        *SEASON, "driver_key", "forename", "surname", (F.col("cents").cast("decimal(18,0)") / 100).cast("decimal(16,2)").alias("points_so_far"),
        "races_left", "title_probability",
    )
