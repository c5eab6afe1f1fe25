"""Drivers rated on one scale by their finishes against teammates.

Teammates drive the same car, so comparing only them rates the driver more than the team. The
chance that driver i beats driver j is taken as s_i / (s_i + s_j) for strengths s = exp(r). The
ratings r are the unique minimum of the log loss over all comparisons plus half the sum of r
squared, which keeps drivers near 1 until there is evidence.

Drivers are dealt into blocks of a bounded size, by the series and time of their first race, so
that most teammates share one. In each round every block finds its own minimum while all other
drivers keep the ratings of the round before. A rating follows a change of its rivals only in
part, so the rounds close in on the common minimum. The slope of the loss at a driver bounds
how far any rating still is from it, because the loss curves upward by at least 1 in every
rating and rivals can only pull towards each other; that bound ends the rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.analytics import teammate_pairs
from paddock.plans.warehouse import Warehouse
from paddock.sources.rounds import Rounds

#: Drivers of a block: one task holds a square matrix of this size.
BLOCK_DRIVERS = 1000
#: Largest distance of a rating from the minimum; strengths are within 0.5 %.
PRECISION = 0.005

_RATED = "driver_key int, rating double, slope double"


def comparisons(wh: Warehouse) -> DataFrame:
    """(winner, loser, races): how often one driver finished ahead of a teammate."""
    a, b = F.col("position_a"), F.col("position_b")
    first = a < b
    return (
        teammate_pairs(wh).where(a != b)
        .groupBy(F.when(first, F.col("driver_a_key")).otherwise(F.col("driver_b_key")).alias("winner"),
                 F.when(first, F.col("driver_b_key")).otherwise(F.col("driver_a_key")).alias("loser"))
        .agg(F.count(F.lit(1)).alias("races"))
    )


def driver_blocks(wh: Warehouse, block_drivers: int) -> DataFrame:
    """(driver_key, block): drivers of one series in the order of their first races, in equal parts."""
    debuts = wh.results().groupBy("driver_key").agg(F.min(F.struct("race_date", "series_id")).alias("debut"))
    order = Window.partitionBy("debut.series_id").orderBy("debut.race_date", "driver_key")
    part = F.floor((F.row_number().over(order) - 1) / block_drivers)
    return debuts.select("driver_key", F.xxhash64("debut.series_id", part).alias("block"))


def _loss(r: np.ndarray, rivals: np.ndarray, own: np.ndarray, wins: np.ndarray, losses: np.ndarray) -> float:
    gap = r[own] - rivals
    return float(wins @ np.logaddexp(0, -gap) + losses @ np.logaddexp(0, gap) + r @ r / 2)


def solve_block(rows: pd.DataFrame) -> pd.DataFrame:
    """The best ratings of a block's drivers, and the slope at those they came with.

    A row holds a driver's record against one rival, with the present ratings of both.
    """
    keys, own = np.unique(rows["driver_key"], return_inverse=True)
    place = np.searchsorted(keys, rows["rival"])
    inside = (place < len(keys)) & (keys[np.minimum(place, len(keys) - 1)] == rows["rival"])
    at = place[inside]
    wins, losses = rows["wins"].to_numpy(float), rows["losses"].to_numpy(float)
    # Records between two drivers of the block are there from both sides: half of each counts.
    share = np.where(inside, 0.5, 1.0)
    rating = np.zeros(len(keys))
    rating[own] = rows["rating"]
    rivals = rows["rival_rating"].to_numpy(float).copy()
    started = None
    while True:
        rivals[inside] = rating[at]
        chance = 1 / (1 + np.exp(rivals - rating[own]))
        slope = rating + np.bincount(own, losses * chance - wins * (1 - chance), len(keys))
        started = slope if started is None else started
        if np.abs(slope).max() < PRECISION / 100:
            return pd.DataFrame({"driver_key": keys, "rating": rating, "slope": started})
        weight = (wins + losses) * chance * (1 - chance)
        curve = np.diag(1 + np.bincount(own, weight, len(keys)))
        np.add.at(curve, (own[inside], at), -weight[inside])
        step, size = np.linalg.solve(curve, slope), 1.0
        before = _loss(rating, rivals, own, share * wins, share * losses)
        while size > 1e-4:
            tried = rating - size * step
            rivals[inside] = tried[at]
            if _loss(tried, rivals, own, share * wins, share * losses) <= before - 1e-4 * size * (slope @ step):
                break
            size /= 2
        rating = rating - size * step


def driver_ratings(wh: Warehouse, block_drivers: int = BLOCK_DRIVERS) -> DataFrame:
    """Comparisons, wins and strength of every driver with a comparable teammate; 1 is neutral."""
    rounds = Rounds(wh.raw.spark)
    pairs = comparisons(wh)
    sides = pairs.select(F.inline(F.array(
        F.struct(F.col("winner").alias("driver_key"), F.col("loser").alias("rival"), F.col("races").alias("wins"), F.lit(0).cast("long").alias("losses")),
        F.struct(F.col("loser").alias("driver_key"), F.col("winner").alias("rival"), F.lit(0).cast("long").alias("wins"), F.col("races").alias("losses")),
    )))
    records = sides.groupBy("driver_key", "rival").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    records = rounds.keep("records", records.join(driver_blocks(wh, block_drivers), "driver_key"))
    ratings = records.select("driver_key", F.lit(0.0).alias("rating")).distinct()
    while True:
        rivals = ratings.select(F.col("driver_key").alias("rival"), F.col("rating").alias("rival_rating"))
        rated = records.join(ratings, "driver_key").join(rivals, "rival").groupBy("block").applyInPandas(solve_block, _RATED)
        solved = rounds.keep("ratings", rated)
        if (solved.agg(F.max(F.abs("slope"))).first()[0] or 0.0) <= PRECISION:
            break
        ratings = solved.select("driver_key", "rating")
    totals = records.groupBy("driver_key").agg(F.sum(F.col("wins") + F.col("losses")).alias("comparisons"), F.sum("wins").alias("wins"))
    return totals.join(solved, "driver_key").join(wh.dim_driver, "driver_key").select(
        "driver_key", "forename", "surname", "comparisons", "wins", F.exp("rating").alias("strength")
    )
