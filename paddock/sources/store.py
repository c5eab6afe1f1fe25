"""Where jobs write, and how a set of tables is published all together or not at all.

Parquet has no multi-table transaction, so every load writes its tables to a
new version folder first.  Nothing there is visible until one small commit
record appears in the store's commit log, naming the version of each table.
Readers take each table from the latest commit that names it, so a load that
fails validation or stops half-way leaves the published tables as they were.
A commit record is a file of its own, written under a hidden name and renamed
when complete: loads that run side by side never touch each other's files, and
the order of commits, not of starts, decides what is current.

The store root comes from the session: ``paddock.output.dir`` when set, else
a ``paddock`` folder under ``spark.sql.warehouse.dir`` (shared storage on a
cluster).
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("paddock.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/paddock"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and stream checkpoints.

    Read from the session's checkpoint directory; when a session has none
    (local runs), a folder under the store root is used.
    """
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def new_version() -> str:
    """A fresh version id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the same run (never an input path)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_state(spark: SparkSession, paths: list[str]) -> str:
    """A tag that changes when a file at one of the paths, or below it, is added, replaced or gone."""
    found = []
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:20]


def can_write(spark: SparkSession, path: str) -> bool:
    """Whether a folder's permissions let this user add files to it."""
    p, fs = _hadoop_path(spark, path)
    try:
        fs.access(p, spark.sparkContext._jvm.org.apache.hadoop.fs.permission.FsAction.WRITE)
    except Py4JJavaError:
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing an earlier one."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


# Published tables whose readers filter by year: stored in one folder per year.
# (The feature store is read whole for model training, so it stays unpartitioned.)
PARTITIONED = {"dashboard_extract": "year"}


class Store:
    """Versioned tables under one root folder with an append-only commit log."""

    def __init__(self, spark: SparkSession, root: str | None = None, parallel_writes: int = 4,
                 partitioned: dict[str, str] | None = None):
        self.spark = spark
        self.root = (root or output_root(spark)).rstrip("/")
        self.parallel_writes = max(1, parallel_writes)
        self.partitioned = dict(PARTITIONED if partitioned is None else partitioned)

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/tables/{name}/v={version}"

    @property
    def commit_log(self) -> str:
        return f"{self.root}/tables/_commit_records"

    def stage(self, name: str, df: DataFrame, version: str, gathered: bool = False) -> DataFrame:
        """Write a table version (not yet visible) and return it read back, lineage cut.

        Tables listed in ``partitioned`` are laid out in one folder per value of
        their partition column, so readers filtering on it skip the rest; ``gathered``
        says that the rows of a value lie together already.
        """
        path = self.table_path(name, version)
        column = self.partitioned.get(name)
        # Rows of a value come together first, or every task would write a file for each.
        writer = (df.hint("rebalance", column) if column and not gathered else df).write.mode("overwrite")
        if column:
            writer = writer.partitionBy(column)
        writer.parquet(path)
        if column:
            # An empty partitioned table has no data files to infer a schema from,
            # so the schema is kept beside the data (hidden from Parquet readers).
            self.spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1) \
                .write.mode("overwrite").text(f"{path}/_schema")
        return self._read_version(name, path)

    def _read_version(self, name: str, path: str, columns: list[str] | None = None) -> DataFrame:
        if name not in self.partitioned:
            return self.spark.read.parquet(path)
        schema = StructType.fromJson(json.loads(self.spark.read.text(f"{path}/_schema").first()[0]))
        # Partition discovery puts the partition column last; restore the table's order.
        return self.spark.read.schema(schema).parquet(path).select(*(columns or schema.fieldNames()))

    def _commit_names(self) -> list[str]:
        """Names of the commit records, in commit order."""
        folder, fs = _hadoop_path(self.spark, self.commit_log)
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(name for name in names if name.endswith(".json") and not name.startswith((".", "_")))

    def commit(self, versions: dict[str, str]) -> None:
        """Make the staged versions visible together.

        Records are numbered; two commits that take the same number at once are
        both kept, and the record names order them the same way for all readers.
        """
        record = uuid.uuid4().hex
        hidden, fs = _hadoop_path(self.spark, f"{self.commit_log}/_{record}.json")
        out = fs.create(hidden, False)
        try:
            out.write(bytearray(json.dumps(versions).encode()))
        finally:
            out.close()
        names = self._commit_names()
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        final, _ = _hadoop_path(self.spark, f"{self.commit_log}/{number:012d}-{record}.json")
        if not fs.rename(hidden, final):
            raise OSError(f"commit record {final} could not be written")

    def discard(self, versions: dict[str, str]) -> None:
        """Remove versions staged by this run that will never be committed."""
        for name, version in versions.items():
            remove_own(self.spark, self.table_path(name, version))

    def current_versions(self, wanted: str | None = None) -> dict[str, str]:
        """Latest committed version of each table, or of the ``wanted`` one only."""
        versions: dict[str, str] = {}
        read = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString
        for name in reversed(self._commit_names()):
            path, fs = _hadoop_path(self.spark, f"{self.commit_log}/{name}")
            record = fs.open(path)
            try:
                versions = json.loads(read(record, "UTF-8")) | versions
            finally:
                record.close()
            if wanted in versions:
                break
        return versions

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame | None:
        """The published version of a table (None before its first publish).

        Partitioned tables come back in their published column order.
        """
        version = self.current_versions(name).get(name)
        if version is None:
            return None
        return self._read_version(name, self.table_path(name, version), columns)

    def publish(self, tables: dict[str, DataFrame], validate=None, then=None, gathered: bool = False) -> dict[str, DataFrame]:
        """Stage all tables, validate the staged data, then commit them together.

        ``then`` receives the staged tables and returns further ones that are
        built from them, such as facts that look up keys in staged dimensions.
        ``validate`` receives all staged tables and returns a DataFrame of
        violations; any row aborts the publish, discards the staged versions
        and raises ``PublishError``.
        ``gathered`` is passed on to ``stage``.
        """
        version = new_version()
        staged: dict[str, DataFrame] = {}
        begun: dict[str, str] = {}
        try:
            for build in (lambda _: tables, then):
                group = build(dict(staged)) if build else {}
                if not group:
                    continue
                begun |= {name: version for name in group}
                # Independent writes run as concurrent Spark jobs, so small tables
                # do not wait behind the large ones.
                with ThreadPoolExecutor(max_workers=min(self.parallel_writes, len(group))) as pool:
                    futures = {name: pool.submit(self.stage, name, df, version, gathered) for name, df in group.items()}
                    staged |= {name: f.result() for name, f in futures.items()}
            if validate is not None:
                violations = validate(staged).collect()
                if violations:
                    raise PublishError([r.asDict() for r in violations])
        except BaseException:
            self.discard(begun)
            raise
        self.commit(begun)
        return staged


class PublishError(RuntimeError):
    """Raised when validation finds violations; nothing was published."""

    def __init__(self, violations: list[dict]):
        self.violations = violations
        super().__init__(f"{len(violations)} constraint rule(s) broken; nothing published: {violations}")
