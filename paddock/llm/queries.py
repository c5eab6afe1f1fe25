"""The corpus jobs over a folder of tables: documents, embeddings, pages, benchmark, labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.columns import read_table
from paddock.llm.decontaminate import leak_report
from paddock.llm.html_text import extract_main_text
from paddock.llm.importance import draw_resembling
from paddock.llm.language_model import score_texts
from paddock.llm.licenses import find_licenses
from paddock.llm.line_dedup import remove_repeated_lines
from paddock.llm.mix import mix_sources
from paddock.llm.near_duplicates import find_near_duplicates
from paddock.llm.repeated_passages import remove_repeated_passages
from paddock.llm.top_k import top_k_inner_products
from paddock.llm.toxicity import train_toxicity


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return leak_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with later copies of three-line passages cut out."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents resampled so that large sources weigh less."""
    return mix_sources(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_k_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labelled documents is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return find_near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "class_id")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(docs, ~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.tokens").alias("n_tokens"),
        F.col("language.known").alias("n_known"),
        F.col("language.train_tokens").alias("train_tokens"),
        F.col("language.base").alias("base_score"),
        F.col("language.score").alias("score"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.col("repeats.bytes").alias("n_bytes"),
        F.col("repeats.removed").alias("n_removed"),
        F.size("repeats.spans").cast("long").alias("n_spans"),
        F.sha2("repeats.kept", 256).alias("kept_sha256"),
    )


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document, with labels and a score.

    The score is the share found of the best notice; a name alone counts half.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("licenses.found")
    names = F.filter(found, lambda f: f["whole_name"])
    starts = F.transform(names, lambda f: f["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    worth = F.transform(found, lambda f: F.when(f["whole_name"], 0.5).otherwise(f["share"]))
    return find_licenses(docs).select(
        "doc_id",
        F.col("licenses.words").alias("n_words"),
        F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(names).alias("base_labels"),
        labels(found).alias("labels"),
        F.coalesce(F.array_max(worth), F.lit(0.0)).alias("score"),
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and draw of every document by its likeness to the benchmark texts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    importance = [F.col(f"importance.{name}") for name in ("weight", "score", "rank")]
    return draw_resembling(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", F.col("importance.features").alias("n_features"), *importance
    )
