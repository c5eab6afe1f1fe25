"""Turn raw documents into a training corpus.

Each stage takes the documents its predecessor kept and returns those it keeps itself, with
the same columns. The last one repeats documents to reach the target mix of sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.columns import read_table, stored
from paddock.llm.decontaminate import find_benchmark_passages
from paddock.llm.line_dedup import remove_repeated_lines
from paddock.llm.mix import mix_sources
from paddock.llm.near_duplicates import find_near_duplicates
from paddock.llm.toxicity import train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely toxic than not go."""
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    return model.score(docs).where("toxicity < 0.5").drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of three-line passages go, and documents of which nothing is left."""
    return remove_repeated_lines(docs).where("lines_removed = 0 or trim(text) != ''").drop("lines_removed")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents the one of the smallest doc_id stays."""
    kept = stored(find_near_duplicates(docs).where("class_id <=> doc_id"))
    # Only where keys repeat can a class have several such rows.
    if not kept.groupBy("class_id_text").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["class_id_text"])
    return kept.drop("class_id", "class_id_text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go.

    Shorter items, such as the answer "yes", occur in ordinary text and remove nothing.
    """
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"), short_items=False)
    return found.where("leaks.hit_words = 0").drop("leaks")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources are resampled so that large ones weigh less."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; the result of each is kept as Parquet."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs = stored(docs)
    return docs
