"""Intermediate tables of jobs that go over their data in rounds.

Each round is written once to the shared checkpoint folder and read back, so its plan never
grows with the number of rounds and a lost executor costs one round at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.store import checkpoint_root, remove_own


class Rounds:
    """Named tables of one job; a new version of a name replaces the one it was built from."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/rounds-{uuid.uuid4().hex}"
        self._latest: dict[str, str] = {}
        self._written = 0

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        self._written += 1
        path = f"{self.root}/{name}-{self._written}"
        df.write.parquet(path)
        if name in self._latest:
            remove_own(self.spark, self._latest[name])
        self._latest[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def only(self, name: str) -> None:
        """Remove all tables but the latest one called `name`."""
        for other in self._latest.keys() - {name}:
            remove_own(self.spark, self._latest.pop(other))
