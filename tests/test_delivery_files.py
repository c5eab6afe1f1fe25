"""CSV deliveries, the manifest beside them, and names that outlive a session."""

import json
import os
import subprocess
import sys
import tempfile

from paddock import jobs
from paddock.plans.warehouse import TABLES
from paddock.sources.catalog import VIEW
from paddock.sources.raw import RAW_TABLES
from tests.builders import delivery, driver, race, result


def write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as out:
        out.write(text)


def test_csv_columns_go_by_name_and_text_stays(spark, scratch):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    write(folder, "status_codes.csv/part-1.csv", 'statusId,status\n1, Spun "off" \n2,"a ""b"",\r\nc"\n3,\\N\n3,\\N\n')
    write(folder, "status_codes.csv/part-2.csv", 'status,extra,statusId\n007,x,4\n"",y,5\n ,z,\n')
    write(folder, "constructors.csv", "constructorId,constructorRef,name,nationality,url\n")
    report = jobs.csv_delivery_import(spark, folder, f"{folder}/out", tables=["status_codes", "constructors"])
    assert {r["file"]: tuple(r)[1:] for r in report.collect()} == {"status_codes": (7, 2, 5), "constructors": (0, 5, 0)}
    rows = spark.read.parquet(f"{folder}/out/status_codes.parquet")
    assert [t for _, t in rows.dtypes] == ["bigint", "string"]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, ' Spun "off" '), (2, 'a "b",\r\nc'), (3, None), (3, None), (4, "007"), (5, None), (None, None)], key=str)


def small_delivery(spark, scratch, drivers):
    raw = delivery(spark, [driver(i, "A", f"S{i}") for i in range(1, drivers + 1)], [race(1, 2024, 1)],
                   [result(i, 1, i, 1, i) for i in range(1, drivers + 1)])
    folder = tempfile.mkdtemp(prefix="delivery-", dir=scratch)
    for name in RAW_TABLES:
        raw[name].coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_the_manifest_lies_beside_the_tables(spark, scratch, fresh_store):
    folder = small_delivery(spark, scratch, 3)
    rows = jobs.raw_manifest(spark, folder).collect()
    with open(f"{folder}/manifest.json") as text:
        document = json.load(text)
    assert document["files"] == [r.asDict() for r in rows] and document["dataset"] == "race-history"
    # A folder without write permission is left alone.
    os.remove(f"{folder}/manifest.json")
    os.chmod(folder, 0o555)
    assert jobs.raw_manifest(spark, folder).count() == len(rows) and not os.path.exists(f"{folder}/manifest.json")
    assert os.path.exists(f"{fresh_store}/manifests/race-history/manifest.json")


def test_jobs_notice_changed_files(spark, scratch, fresh_store):
    folder, larger = (small_delivery(spark, scratch, drivers) for drivers in (3, 4))
    assert [jobs.season_summary(spark, folder).first()["drivers"] for _ in range(2)] == [3, 3]
    for name in ("drivers", "results"):
        spark.read.parquet(f"{larger}/{name}.parquet").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    assert jobs.season_summary(spark, folder).first()["drivers"] == 4


def test_the_stored_view_follows_the_tables(spark, scratch, fresh_store):
    for drivers in (3, 3, 5):
        folder = small_delivery(spark, scratch, drivers)
        report = {r["object_name"]: tuple(r)[1:] for r in jobs.warehouse_catalog(spark, folder).collect()}
        assert report.keys() == {*TABLES, VIEW}
        assert report["dim_driver"] == ("table", 8, drivers) and report[VIEW] == ("view", 19, drivers)
        wanted = jobs.bi_view_extract(spark, folder)
        view = spark.newSession().table(VIEW)
        assert view.dtypes == wanted.dtypes and sorted(map(tuple, view.collect())) == sorted(map(tuple, wanted.collect()))


LATER = """
import sys
from paddock import jobs
from paddock.session import get_session
home, folder = sys.argv[1:3]
spark = get_session("names", "local[2]", {"spark.sql.warehouse.dir": home + "/warehouse", "spark.sql.shuffle.partitions": "2",
    "spark.hadoop.javax.jdo.option.ConnectionURL": f"jdbc:derby:;databaseName={home}/names;create=true"}, lasting_catalog=True)
if len(sys.argv) > 3:
    jobs.warehouse_catalog(spark, folder)
print("rows", spark.sql("SELECT count(*) FROM vw_main").first()[0], spark.sql("SELECT count(*) FROM dim_driver").first()[0])
"""


def test_names_last_beyond_the_application(spark, scratch):
    folder, home = small_delivery(spark, scratch, 4), tempfile.mkdtemp(prefix="names-", dir=scratch)
    for more in (["publish"], []):
        done = subprocess.run([sys.executable, "-c", LATER, home, folder, *more], capture_output=True, text=True, cwd=home, timeout=600,
                              env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
        assert "rows 4 4" in done.stdout, done.stderr[-2000:]
