"""Streaming ingest and standings: batches, restarts and re-delivered files."""

import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans.warehouse import conform_result_rows
from paddock.sources.raw import RawTables
from paddock.streaming import results as stream
from tests.conftest import data_root


def _split_results(spark, scratch, parts):
    """Write the small delivery's results as separate files, returning their folders."""
    raw = RawTables(spark, os.path.join(data_root(), "sf0.001"))
    base = tempfile.mkdtemp(prefix="split-", dir=scratch)
    ordered = raw["results"].withColumn("_part", F.col("resultId") % parts)
    folders = []
    for p in range(parts):
        folder = f"{base}/part{p}"
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return raw, folders


def _copy_files(spark, folders, into, start=0):
    for i, folder in enumerate(folders, start=start):
        spark.read.parquet(folder).coalesce(1).write.mode("overwrite").parquet(f"{into}/delivery{i}")


def test_ingest_resumes_without_duplicates(spark, scratch):
    raw, parts = _split_results(spark, scratch, 3)
    source = tempfile.mkdtemp(prefix="incoming-", dir=scratch)
    target = tempfile.mkdtemp(prefix="ingested-", dir=scratch)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    args = (raw["races"], raw["drivers"], raw["constructors"], target, checkpoint, 1)
    _copy_files(spark, parts[:2], source)
    stream.ingest_results(spark, source + "/*", *args)
    first = stream.read_ingested(spark, target).count()
    _copy_files(spark, parts[2:], source, start=2)
    stream.ingest_results(spark, source + "/*", *args)
    # Running again with nothing new adds nothing, and neither do the same rows
    # delivered again under another file name.
    stream.ingest_results(spark, source + "/*", *args)
    _copy_files(spark, parts[:1], source, start=7)
    stream.ingest_results(spark, source + "/*", *args)
    got = stream.read_ingested(spark, target)
    quarantined = stream.read_ingested(spark, target, "quarantine")
    conformed = conform_result_rows(raw["results"])
    expected = (conformed.join(raw["races"].select(F.col("raceId").alias("race_id")), "race_id", "left_semi")
                .join(raw["drivers"].select(F.col("driverId").alias("driver_id")), "driver_id", "left_semi")
                .join(raw["constructors"].select(F.col("constructorId").alias("constructor_id")), "constructor_id",
                      "left_semi"))
    assert 0 < first < got.count()
    assert sorted(got.collect()) == sorted(expected.select(stream.INGEST_COLUMNS).collect())
    assert got.count() + quarantined.count() == raw["results"].count()
    assert got.select("result_id").distinct().count() == got.count()


def test_a_large_batch_is_compared_in_many_tasks(spark, monkeypatch):
    # Made-up results: every row comes twice, one id is shared by two different rows.
    ids = [*range(100), *range(100), 7]
    batch = spark.createDataFrame([(n, "x" if i < 200 else "y") for i, n in enumerate(ids)], "resultId long, position string")
    monkeypatch.setattr(stream, "ROWS_PER_TASK", 10)
    rows = stream.new_rows(batch, 0, [])
    assert rows.rdd.getNumPartitions() == 21
    assert sorted((r["resultId"], r["position"]) for r in rows.collect()) == sorted([(n, "x") for n in range(100)] + [(7, "y")])


def test_standings_equal_the_batch_computation(spark, scratch):
    raw, parts = _split_results(spark, scratch, 4)
    source = tempfile.mkdtemp(prefix="incoming-", dir=scratch)
    target = tempfile.mkdtemp(prefix="standings-", dir=scratch)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-", dir=scratch)
    # Later rounds arrive first: results are split by id, not by race order.
    _copy_files(spark, parts[::-1][:2], source)
    stream.run_standings(spark, source + "/*", raw["races"], raw["drivers"], target, checkpoint, 1)
    _copy_files(spark, parts[::-1][2:], source, start=2)
    stream.run_standings(spark, source + "/*", raw["races"], raw["drivers"], target, checkpoint, 1)
    _copy_files(spark, parts[:1], source, start=9)
    stream.run_standings(spark, source + "/*", raw["races"], raw["drivers"], target, checkpoint, 1)
    got = stream.current_standings(spark, target)
    expected = stream.standings_of(stream.season_entries(raw["results"], raw["races"], raw["drivers"]))
    assert sorted(got.collect()) == sorted(expected.select(got.columns).collect())


def test_a_stream_finds_its_progress_in_the_next_session(spark, fresh_store, scratch):
    before = stream.stream_locations(spark, "ingest", "/deliveries/results")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="other-session-", dir=scratch))
    assert stream.stream_locations(spark, "ingest", "/deliveries/results") == before
