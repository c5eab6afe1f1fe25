"""Delivery description and cleaning laws on the small delivery."""

import json
import os
import tempfile

from paddock import jobs
from paddock.plans.quality import cleaning_summary_of, clean_table
from paddock.sources.raw import RAW_TABLES, RawTables
from tests.conftest import data_root


def _folder():
    return os.path.join(data_root(), "sf0.001")


def _bytes(path):
    if os.path.isfile(path):
        return os.path.getsize(path)
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs
               if not f.startswith((".", "_")))


def test_manifest_rows_sizes_and_document(spark, scratch):
    out = tempfile.mkdtemp(prefix="manifest-", dir=scratch)
    rows = jobs.raw_manifest(spark, _folder(), dataset="example-delivery", out_dir=out).collect()
    raw = RawTables(spark, _folder())
    assert [r["filename"] for r in rows] == RAW_TABLES
    for r in rows:
        path = raw.path(r["filename"])
        assert r["rows"] == raw[r["filename"]].count()
        assert r["columns"] == len(raw[r["filename"]].columns)
        assert r["size_kb"] == round(_bytes(path) / 1024, 2)
    with open(f"{out}/manifest.json") as text:
        document = json.load(text)
    assert document["dataset"] == "example-delivery"
    assert [f["filename"] for f in document["files"]] == RAW_TABLES


def test_cleaning_is_idempotent_and_only_adds_nulls(spark, scratch):
    out = tempfile.mkdtemp(prefix="cleaned-", dir=scratch)
    summary = {r["file"]: r for r in jobs.clean_raw_tables(spark, _folder(), out).collect()}
    for name in RAW_TABLES:
        assert summary[name]["nulls_after"] >= summary[name]["nulls_before"]
        cleaned = spark.read.parquet(f"{out}/{name}.parquet")
        again = clean_table(cleaned)
        assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, cleaned.collect()), key=repr)
        second = cleaning_summary_of(name, cleaned).first()
        assert second["nulls_before"] == second["nulls_after"] == summary[name]["nulls_after"]
        assert cleaned.schema == RawTables(spark, _folder())[name].schema
