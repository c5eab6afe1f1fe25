"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def without(df: DataFrame, *names: str) -> DataFrame:
    """The columns of `df` except those called `names`, in any letter case."""
    gone = {name.lower() for name in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in gone])


def unused(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` has it in any letter case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_by_batch(df: DataFrame, name: str, kind: DataType, values: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """Append column `name`, computed in Python for one Arrow batch of rows at a time.

    The other columns pass through unchanged; one of the same name is replaced. `values`
    returns a value for every row of its batch and must not keep state between batches.
    """
    df = without(df, name)
    arrow = to_arrow_type(kind)

    def run(batches):
        for batch in batches:
            column = pa.array(values(batch), type=arrow)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, name])

    return df.mapInArrow(run, StructType([*df.schema.fields]).add(name, kind))


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; where it has none, one under the warehouse is set."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", f"{warehouse}/checkpoints"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and read from the shared checkpoint folder from then on."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet under the shared checkpoint folder and read back.

    Smaller than a checkpoint for tables with long texts, and columns can be left unread.
    """
    folder = f"{checkpoint_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
