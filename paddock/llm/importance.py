"""Draw the documents that resemble a target set, by importance resampling.

Documents and target texts are described by their runs of one to three words, hashed into a
fixed number of buckets. A bucket's gain is the log ratio of its share in the target to its
share in the corpus, and a document weighs as much as the gains of its runs together. Gumbel
noise fixed by the document's key turns the highest scores into a random draw by weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, pre_tokenizers

from paddock.llm.columns import add_by_batch, stored, unused, without
from paddock.operators.keys import dense_keys

#: Characters handed to the splitter at once; it needs many times their size for offsets.
PIECE = 1 << 20

_GAP = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_FEATURES = "words long, buckets binary"


def pieces(text: str) -> Iterator[str]:
    """`text` cut behind every `PIECE` characters at the next gap between words."""
    start, gap = 0, re.compile(f"[{_GAP}]")
    while start < len(text):
        cut = gap.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def word_run_buckets(text: str | None, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to `longest` consecutive words."""
    splitter = pre_tokenizers.Split(Regex(f"[^{_GAP}]+"), behavior="removed", invert=True)
    parts, count, before = [np.zeros(0, np.uint32)], 0, []
    # On bytes, lower() changes A-Z only.
    for piece in pieces((text or "").encode().lower().decode()):
        offsets = [offset for _, offset in splitter.pre_tokenize_str(piece)]
        words = before + [piece[start:end].encode() for start, end in offsets]
        spaced = [b" " + word for word in words]
        runs = list(map(crc32, words))
        parts.append(np.array(runs[len(before) :], np.uint32))
        for more in range(1, longest):
            # The checksum of a run goes on from that of the run without its last word.
            runs = list(map(crc32, spaced[more:], runs))
            parts.append(np.array(runs[max(len(before) - more, 0) :], np.uint32))
        count += len(offsets)
        before = words[len(words) - longest + 1 :] if longest > 1 else []
    return count, np.concatenate(parts) % np.uint32(buckets)


def with_features(docs: DataFrame, text_col: str, name: str, buckets: int, longest: int) -> DataFrame:
    def describe(batch: pa.RecordBatch) -> list:
        found = (word_run_buckets(text, buckets, longest) for text in batch.column(batch.schema.get_field_index(text_col)).to_pylist())
        return [{"words": words, "buckets": runs.astype("<u4" if buckets > 1 << 16 else "<u2").tobytes()} for words, runs in found]

    return add_by_batch(docs, name, StructType.fromDDL(_FEATURES), describe)


def _numbers(value: bytes, buckets: int) -> np.ndarray:
    return np.frombuffer(value, "<u4" if buckets > 1 << 16 else "<u2")


def bucket_counts(features: DataFrame, name: str, buckets: int) -> np.ndarray:
    """How many runs of all rows fall in each bucket; every task adds up its own first."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                total += np.bincount(_numbers(value, buckets), minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "runs": total})

    parts = features.select(f"{name}.buckets").mapInArrow(count, "bucket long, runs long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 ln(target share / corpus share)) of each bucket, one run added to every bucket."""
    size = len(corpus)
    all_corpus, all_target = int(corpus.sum()) + size, int(target.sum()) + size
    ratios = [(int(t) + 1) * all_corpus / ((int(s) + 1) * all_target) for s, t in zip(corpus, target, strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def draw_resembling(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    key_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 10_000,
    longest: int = 3,
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """`docs` without their text, with a struct `importance` (words, features, weight, score, rank).

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn: those
    of the highest score, ties to the smaller key. They are ranked from 1; all others have a
    null rank. `target` needs the text column only. To get the drawn texts, join on the key.

    A null or empty text has no features and weight 0. A null key draws its noise as an empty
    one. Repeated rows are documents of their own with equal scores and different ranks. An
    empty target, like an empty table of documents, is no error. A column `importance` is
    replaced.
    """
    docs = without(docs, "importance")
    name = unused(docs, "features")
    described = stored(without(with_features(docs, text_col, name, buckets, longest), text_col))
    wanted = with_features(target.select(text_col), text_col, name, buckets, longest)
    gains = bucket_gains(bucket_counts(described, name, buckets), bucket_counts(wanted, name, buckets))

    def weigh(batch: pa.RecordBatch) -> list:
        rows = batch.column(batch.schema.get_field_index(name)).to_pylist()
        runs = [_numbers(row["buckets"], buckets) for row in rows]
        return [{"words": row["words"], "features": len(r), "weight": int(gains[r].sum())} for row, r in zip(rows, runs, strict=True)]

    weighed = add_by_batch(described, "importance", StructType.fromDDL("words long, features long, weight long"), weigh)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key_col).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    score = unused(docs, "minus_score")
    scored = stored(without(weighed, name).withColumn(score, -(F.col("importance.weight") + noise)))

    enough = F.col("importance.words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    rank = unused(docs, "rank")
    ranked = dense_keys(scored.where(enough), score, rank, "long", ties=[key_col])
    rows = ranked.unionByName(scored.where(~enough).withColumn(rank, F.lit(None).cast("long")))
    importance = F.struct("importance.*", (-F.col(score)).alias("score"), F.when(F.col(rank) <= drawn, F.col(rank)).alias("rank"))
    return rows.withColumn("importance", importance).drop(score, rank)
