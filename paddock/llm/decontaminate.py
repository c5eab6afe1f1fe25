"""Find passages of benchmark questions and answers inside documents.

Every run of ten consecutive benchmark words is a pattern. One Aho-Corasick automaton over
all patterns reads each document once, word by word, and reports every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from paddock.llm.columns import add_by_batch
from paddock.llm.textbytes import utf8

#: Words are runs of a-z, 0-9 and all non-ASCII bytes; A-Z count as a-z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

#: words: words of the text; hit_words: those inside a pattern; items: benchmark items found,
#: as text, sorted; spans: character ranges of the hits in the original text.
LEAKS = (
    StructType()
    .add("words", LongType())
    .add("hit_words", LongType())
    .add("items", ArrayType(StringType()))
    .add("spans", ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType())))
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PassageFinder:
    """The automaton of a set of (item id, text) pairs, built on first use in each worker."""

    def __init__(self, items: list[tuple[str, bytes]], window: int, short_items: bool = True):
        self.items, self.window, self.short_items, self._ready = items, window, short_items, None

    def __getstate__(self):
        return {"items": self.items, "window": self.window, "short_items": self.short_items, "_ready": None}

    def _build(self):
        numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in self.items:
            ids = tuple(numbers.setdefault(word, len(numbers) + 1) for word in words_of(text))
            if len(ids) < self.window and not self.short_items:
                continue
            for start in range(max(len(ids) - self.window, 0) + 1):
                if ids:
                    owners.setdefault(ids[start : start + self.window], set()).add(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for pattern, found in owners.items():
            automaton.add_word(pattern, (len(pattern), found))
        if owners:
            automaton.make_automaton()
        return numbers, automaton if owners else None

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ranges of hit words and the items they belong to."""
        self._ready = self._ready or self._build()
        numbers, automaton = self._ready
        ranges: list[tuple[int, int]] = []
        items: set[str] = set()
        if automaton is None or not words:
            return ranges, items
        for last, (length, found) in automaton.iter(tuple([numbers.get(word, 0) for word in words])):
            ranges.append((last + 1 - length, last + 1))
            items |= found
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def character_spans(text: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Where ranges of words stand in the original text, in characters."""
    plain = text.translate(_WORD_BYTES)
    wanted = {edge for start, end in ranges for edge in (start, end - 1)}
    at, bounds = 0, {}
    for number, word in enumerate(plain.split()):
        at = plain.index(word, at)
        if number in wanted:
            bounds[number] = (at, at + len(word))
        at += len(word)
    length = lambda stop: len(text[:stop].decode("utf-8", "replace"))
    return [{"start": length(bounds[start][0]), "end": length(bounds[end - 1][1])} for start, end in ranges]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most_words: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark in lists of at most `most_words` words (or one longer item)."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), text_col).where(f"`{text_col}` is not null")
    for item, text in rows.toLocalIterator():
        text = text.encode()
        length = len(words_of(text))
        if block and size + length > most_words:
            yield block
            block, size = [], 0
        block.append((item or "", text))
        size += length
    yield block


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    block_words: int = 200_000,
    result_col: str = "leaks",
    short_items: bool = True,
) -> DataFrame:
    """`docs` with a struct column `result_col` (see LEAKS) telling which benchmark items occur.

    A pattern is `window` consecutive words of an item, or a whole shorter item unless
    `short_items` is false; an item without words has none. Matches overlap freely. A null or empty text has no words and no
    hits; repeated rows get equal results; an empty benchmark finds nothing.

    An automaton holds at most `block_words` benchmark words (some 80 MB in a worker). A
    larger benchmark is split over several automata that read the text one after the other.
    """
    index = docs.columns.index(text_col) if text_col in docs.columns else None
    if index is None:
        raise ValueError(f"documents have no column {text_col}")
    for number, block in enumerate(_blocks(benchmark, item_id_col, item_text_col, block_words)):
        finder = docs.sparkSession.sparkContext.broadcast(PassageFinder(block, window, short_items))

        def scan(batch, finder=finder, later=number > 0):
            offsets, data = utf8(batch.column(text_col))
            before = batch.column(f"{result_col} before").to_pylist() if later else None
            out = []
            for row in range(len(batch)):
                text = data[offsets[row] : offsets[row + 1]].tobytes()
                words = words_of(text)
                ranges, items = finder.value.find(words)
                if later and before[row]["ranges"]:
                    ranges = merged(ranges + [(r["start"], r["end"]) for r in before[row]["ranges"]])
                if later:
                    items = items | set(before[row]["items"])
                out.append(
                    {
                        "words": len(words),
                        "hit_words": sum(end - start for start, end in ranges),
                        "items": sorted(items),
                        "spans": character_spans(text, ranges) if ranges else [],
                        "ranges": [{"start": start, "end": end} for start, end in ranges],
                    }
                )
            return out

        if number:
            docs = docs.withColumnRenamed(result_col, f"{result_col} before")
        ranges = LEAKS["spans"].dataType
        docs = add_by_batch(docs, result_col, StructType([*LEAKS.fields]).add("ranges", ranges), scan)
        if number:
            docs = docs.drop(f"{result_col} before")
    return docs.withColumn(result_col, F.col(result_col).dropFields("ranges"))


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark passages and a digest of the items found."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        F.col("leaks.words").alias("n_words"),
        F.col("leaks.hit_words").alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.hit_words") > 0).alias("contaminated"),
    )
