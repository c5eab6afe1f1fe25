"""Keep the stored feature table up to date season by season.

The features of a season depend on its own results only. An index names, for every season, the
version that holds its rows and a fingerprint of the results they were built from. A delivery
rebuilds the seasons whose fingerprint has changed and publishes a new index; the files of all
other seasons stay as they are, and readers see either the old index or the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.features import BASE_COLUMNS, FEATURE_COLUMNS, feature_store, results_base
from paddock.plans.warehouse import Warehouse
from paddock.sources.rounds import Rounds
from paddock.sources.store import Store, new_version, remove_own

SEASON = ["series_id", "year"]
INDEX = "feature_seasons"
_INDEX = "series_id long, year int, season string, version string, row_count long, fingerprint decimal(38,0)"


def read_features(store: Store) -> DataFrame | None:
    """The stored feature table as the latest index describes it; None while no season is stored."""
    index = store.read(INDEX)
    if index is None or index.isEmpty():
        return None
    rows = store.spark.read.parquet(f"{store.root}/season_features")
    place = ["version", "season", *SEASON]
    return rows.join(index.select(place), place, "left_semi").select(FEATURE_COLUMNS)


def _write_seasons(store: Store, features: DataFrame) -> DataFrame:
    """Store the rows under a new version; (series_id, year, season, version, row_count).

    The seasons of all series in a year share a folder, named in ``season``: there may be
    hundreds of thousands of seasons, and a file for each takes far longer than its rows.
    """
    version = new_version()
    path = f"{store.root}/season_features/version={version}"
    season = F.concat(F.lit("year_"), F.col("year").cast("string")).alias("season")
    try:
        features.select("*", season).hint("rebalance", "season").write.partitionBy("season").parquet(path)
        counts = store.spark.read.parquet(path).groupBy(*SEASON, "season").agg(F.count(F.lit(1)).alias("row_count"))
        return counts.withColumn("version", F.lit(version))
    except BaseException:
        remove_own(store.spark, path)
        raise


def update_features(wh: Warehouse, store: Store, window: int = 5) -> DataFrame:
    """Rebuild the seasons that a delivery changes, and list all seasons with rows before or after."""
    rounds, base = Rounds(store.spark), results_base(wh, by_race=True)
    values = F.xxhash64(F.lit(window), *BASE_COLUMNS, "status_category").cast("decimal(38,0)")
    state = base.groupBy(*SEASON).agg(F.sum(values).alias("fingerprint"))
    index = store.read(INDEX)
    old = index if index is not None else store.spark.createDataFrame([], _INDEX)
    seasons = rounds.keep("seasons", old.withColumnRenamed("fingerprint", "old_fingerprint").join(state, SEASON, "full").withColumn(
        "rebuilt", ~F.col("fingerprint").eqNullSafe(F.col("old_fingerprint"))
    ))
    same, changed = seasons.where("not rebuilt"), seasons.where("rebuilt and fingerprint is not null").select(*SEASON, "fingerprint")
    columns = [F.col(name) for name in old.columns]
    after = same.select(columns)
    if not changed.isEmpty():
        part = base.join(changed.select(SEASON), SEASON, "left_semi")
        written = _write_seasons(store, feature_store(wh, window, part))
        after = after.unionByName(changed.join(written, SEASON).select(columns))
    if index is None or not seasons.where("rebuilt").isEmpty():
        after = store.publish({INDEX: after})[INDEX]
    counts = after.select(*SEASON, F.col("row_count").alias("after"))
    return seasons.join(counts, SEASON, "left").select(
        *SEASON, F.coalesce("row_count", F.lit(0)).alias("rows_before"), F.coalesce("after", F.lit(0)).alias("rows_after"), "rebuilt"
    )
