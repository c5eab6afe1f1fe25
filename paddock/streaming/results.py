"""Result files arriving as a stream.

``ingest_results`` cleans and conforms each micro-batch exactly as the batch
loader does, appends rows with a known race, driver and constructor to the
results table and sends the others to a quarantine table.  Each batch writes
to its own ``_batch=<id>`` folder in overwrite mode, so a batch replayed
after a failure replaces its own output instead of duplicating it; the file
source's checkpoint remembers which files were processed, so a restart
resumes where it stopped and a file delivered again under the same name adds
nothing.

Both streams also drop rows they have already stored, keyed by result id and a
hash of the whole row, so the same rows delivered again under another file
name add nothing either; two different rows that share an id are both kept.
Each batch looks them up among the stored rows of its own range of ids, so the
stream itself remembers nothing but its files, however long it runs.

``standings`` keeps season points, entries and wins per driver. A batch stores
its results and adds up again, from the stored results, the driver-seasons that
it touches, so a late result for an early race still counts. The rows updated by
each batch are appended to a log; the current standings are the newest row per key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.warehouse import conform_result_rows
from paddock.sources.raw import RAW_SCHEMAS
from paddock.sources.store import output_root, path_exists

INGEST_COLUMNS = [
    "result_id", "race_id", "driver_id", "constructor_id", "status_id", "grid", "position", "position_order",
    "points", "laps", "time_text", "milliseconds", "fastest_lap_time_text", "fastest_lap_ms",
]

STANDINGS_KEY = ["series_id", "year", "driver_id"]

# Part of every stream folder: a checkpoint only resumes the query shape that
# wrote it, so a change to a stream's operators takes a new layout number.
STREAM_LAYOUT = "4"


def source_tag(path: str) -> str:
    """Short stable tag of a source path, so each source keeps its own checkpoint and output."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def read_results_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream result files at ``path`` (a folder of Parquet files, or one file) with the declared schema."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(RAW_SCHEMAS["results"]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).load(p.getParent().toString())
    return reader.load(path)


# Rows of a batch that one task compares.
ROWS_PER_TASK = 250_000


def new_rows(batch: DataFrame, batch_id: int, stored: list[str]) -> DataFrame:
    """The different rows of a batch that no other batch has put into the ``stored`` tables, with their hash.

    Equal rows come together before they are reduced, in as many tasks as the batch needs: a task
    that reduced what it had scanned would sort a whole file in memory.
    """
    low, high, count = batch.agg(F.min("resultId"), F.max("resultId"), F.count(F.lit(1))).first()
    rows = batch.withColumn("row_hash", F.xxhash64(*batch.columns)) \
        .repartition(-(-count // ROWS_PER_TASK) or 1, "resultId", "row_hash").dropDuplicates(["resultId", "row_hash"])
    for path in stored:
        if path_exists(batch.sparkSession, path):
            seen = batch.sparkSession.read.parquet(path).where(F.col("_batch") != batch_id)
            near = seen.where(F.col("result_id").between(low, high) | F.col("result_id").isNull()).select("result_id", F.col("row_hash").alias("seen_hash"))
            rows = rows.join(near, F.col("resultId").eqNullSafe(F.col("result_id")) & (F.col("row_hash") == F.col("seen_hash")), "left_anti")
    return rows


def _ids(static: DataFrame, source: str, name: str) -> DataFrame:
    return static.select(F.col(source).alias(name)).filter(F.col(name).isNotNull()).distinct() \
        .withColumn(f"_{name}_known", F.lit(True))


def split_batch(batch: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Conform one batch and flag each row as matched (race, driver and constructor all known)."""
    flagged = (
        conform_result_rows(batch, "row_hash")
        .join(_ids(races, "raceId", "race_id"), "race_id", "left")
        .join(_ids(drivers, "driverId", "driver_id"), "driver_id", "left")
        .join(_ids(constructors, "constructorId", "constructor_id"), "constructor_id", "left")
    )
    known = [F.coalesce(F.col(f"_{c}_known"), F.lit(False)) for c in ("race_id", "driver_id", "constructor_id")]
    return flagged.withColumn("_matched", known[0] & known[1] & known[2]).withColumns({
        "unknown_race": ~known[0], "unknown_driver": ~known[1], "unknown_constructor": ~known[2],
    })


def ingest_results(
    spark: SparkSession,
    source: str,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the ingest stream until all available files are processed (restartable)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, batch_id, [f"{target}/results", f"{target}/quarantine"])
        rows = split_batch(fresh, races, drivers, constructors).persist()
        try:
            rows.filter("_matched").select(*INGEST_COLUMNS, "row_hash") \
                .write.mode("overwrite").parquet(f"{target}/results/_batch={batch_id}")
            rows.filter(~F.col("_matched")).select(
                INGEST_COLUMNS + ["row_hash", "unknown_race", "unknown_driver", "unknown_constructor"]
            ).write.mode("overwrite").parquet(f"{target}/quarantine/_batch={batch_id}")
        finally:
            rows.unpersist()

    query = (
        read_results_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str, table: str = "results") -> DataFrame:
    path = f"{target}/{table}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], conform_result_rows(
            spark.createDataFrame([], RAW_SCHEMAS["results"])).select(INGEST_COLUMNS).schema)
    return spark.read.parquet(path).drop("_batch", "row_hash")


def season_entries(results: DataFrame, races: DataFrame, drivers: DataFrame, *kept: str) -> DataFrame:
    """Results of known races and drivers with their season, and what counts in the standings."""
    race_season = races.select(
        F.col("raceId"), F.col("seriesId").cast("bigint").alias("series_id"), F.col("year").cast("int").alias("year")
    )
    known_drivers = drivers.select("driverId").distinct()
    return results.join(race_season, "raceId", "inner").join(known_drivers, "driverId", "left_semi").select(
        "series_id", "year", F.col("driverId").cast("bigint").alias("driver_id"), "points",
        F.coalesce(F.col("positionOrder") == 1, F.lit(False)).alias("won"), F.col("resultId").alias("result_id"), *kept,
    )


def standings_of(entries: DataFrame) -> DataFrame:
    """Points, entries and wins per driver-season."""
    return entries.groupBy(*STANDINGS_KEY).agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("entries"), F.count_if("won").alias("wins")
    )


def run_standings(
    spark: SparkSession,
    source: str,
    races: DataFrame,
    drivers: DataFrame,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        entries = f"{target}/entries"
        fresh = season_entries(new_rows(batch, batch_id, [entries]), races, drivers, "row_hash")
        fresh.write.mode("overwrite").parquet(f"{entries}/_batch={batch_id}")
        stored = spark.read.parquet(entries)
        touched = stored.where(F.col("_batch") == batch_id).select(STANDINGS_KEY).distinct()
        years = [row["year"] for row in touched.select("year").distinct().collect()]
        totals = standings_of(stored.where(F.col("year").isin(years)).join(touched, STANDINGS_KEY, "left_semi"))
        totals.write.mode("overwrite").parquet(f"{target}/updates/_batch={batch_id}")

    query = (
        read_results_stream(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_standings(spark: SparkSession, target: str) -> DataFrame:
    """The newest row per (series, year, driver) in the upsert log."""
    log = spark.read.parquet(f"{target}/updates")
    newest = F.max_by(F.struct("points", "entries", "wins"), F.col("_batch"))
    return log.groupBy(*STANDINGS_KEY).agg(newest.alias("_s")).select(
        *STANDINGS_KEY, "_s.points", "_s.entries", "_s.wins"
    )


def stream_locations(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a streaming job for one source.

    The checkpoint lies beside the output: the session's own checkpoint folder is
    new in every session, and a stream must find its progress again in the next.
    """
    home = f"{output_root(spark)}/streams/{job}/layout{STREAM_LAYOUT}-{source_tag(source)}"
    return f"{home}/output", f"{home}/checkpoint"
