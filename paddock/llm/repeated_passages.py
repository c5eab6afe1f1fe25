"""Cut passages out of documents that occur elsewhere in the corpus, byte for byte.

Suffixes are sorted so that equal beginnings meet. Sampled splitters deal them over buckets by
their beginning, each bucket is sorted by multikey quicksort, and what is equal to a splitter,
and so may lie in several buckets, is counted across them.

Sorting a suffix for every byte would move the corpus many times over, so it is done twice
with fewer. First only suffixes at anchors are sorted: every string of the wanted length holds
an anchor, chosen by its content alone. An anchor whose surroundings occur once rules out all
strings around it, and surroundings that are equal as a whole settle them too. Only strings
around the remaining anchors are then sorted themselves. Beginnings are compared by 64-bit
fingerprints; the order among different beginnings does not matter here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from paddock.llm.columns import add_by_batch, stored, without
from paddock.llm.textbytes import PIECE_BYTES, SpanHasher, row_groups, utf8

#: One document in so many is looked at to place the splitters.
SAMPLED = 64
#: Suffixes of a bucket, about: what one task sorts at a time.
BUCKET_ROWS = 4_000_000
_PLACE_BITS = np.uint64(24)

#: What is known of the strings that start in a run: all repeat; or they must be compared,
#: and their own repeats are wanted; or they only stand for equal runs.
REPEATED, OPEN, EXAMPLE = 0, 1, 2


def slices(offsets: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(first row, offsets, place in the row) of pieces; long rows overlap by length - 1 bytes."""
    for a, b in row_groups(offsets):
        if b - a > 1 or offsets[b] - offsets[a] <= 2 * PIECE_BYTES:
            yield a, offsets[a : b + 1], 0
            continue
        for start in range(offsets[a], offsets[b] - length + 1, PIECE_BYTES):
            yield a, np.array([start, min(start + PIECE_BYTES + length - 1, offsets[b])]), start - offsets[a]


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(row, start, count, beginning, surroundings) of runs of strings that share an anchor.

    The anchor of a string is the half-length part of smallest fingerprint within it, so equal
    strings have their anchors at equal places. `beginning` is the fingerprint of the anchor,
    `surroundings` that of all bytes of the run's strings together with the anchor's place.
    """
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hasher = SpanHasher(data)
    prints = hasher.windows(half)
    place = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least = (prints & ~place) | np.arange(len(prints), dtype=np.uint64)
    width, reach = length - half + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    anchors = (least & place).astype(np.int64)
    starts = np.arange(len(anchors))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    inside = starts + length <= offsets[1:][row]
    key = np.where(inside, anchors, -1 - row)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    count = np.diff(np.concatenate([first, [len(key)]]))
    first, count = first[inside[first]], count[inside[first]]
    around = hasher.spans(first, first + count + length - 1) + (anchors[first] - first).astype(np.uint64)
    return row[first], first - offsets[row[first]], count, prints[anchors[first]].view(np.int64), around.view(np.int64)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by the first key, and only where it ties by the next ones."""
    order = np.argsort(keys[0], kind="stable")
    if len(keys) > 1 and len(order):
        sorted_key = keys[0][order]
        new = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
        group = np.cumsum(new)
        tied = np.flatnonzero(~new | np.concatenate([~new[1:], [False]]))
        inner = order[tied]
        order[tied] = inner[np.lexsort((keys[1][inner], group[tied]))]
    return order


def _group_sizes(*sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows sorted by keys: the size of each row's group and whether it is the first."""
    new = np.zeros(len(sorted_keys[0]), bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    group = np.cumsum(new) - 1
    return np.bincount(group)[group] if len(group) else group, new


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


class Splitters:
    """Beginnings of fingerprints that divide suffixes evenly over buckets.

    The 52 bits that are compared are what percentiles, being doubles, give back exactly.
    """

    def __init__(self, keys: np.ndarray, buckets: int):
        keys, self.buckets = np.sort(keys), buckets
        self.keys = keys[np.linspace(0, len(keys) - 1, buckets + 1).astype(int)[1:-1]] if len(keys) else keys

    def bucket(self, keys: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The bucket of each key; one equal to several splitters is spread over theirs."""
        low, high = np.searchsorted(self.keys, keys >> 12, "left"), np.searchsorted(self.keys, keys >> 12, "right")
        return low + (spread & 0x7FFFFFFF) % (high - low + 1)

    def shared(self, keys: np.ndarray) -> np.ndarray:
        return np.isin(keys >> 12, self.keys)


def _place_splitters(sample: DataFrame, key: str) -> Splitters:
    """Splitters for as many buckets as the suffixes need, and at least one for each shuffle partition."""
    sample = stored(sample.select(F.shiftright(key, 12).alias("key")))
    buckets = max(int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-sample.count() * SAMPLED // BUCKET_ROWS))
    cuts = [i / (16 * buckets) for i in range(16 * buckets + 1)]
    found = sample.agg(F.percentile_approx("key", cuts, 100_000)).first()[0]
    return Splitters(np.array(found or [], np.int64), buckets)


def _emit_runs(length: int, splitters: Splitters | None = None):
    def run(batches):
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            offsets, data = utf8(batch.column("text"))
            for a, bounds, shift in slices(offsets, length):
                row, start, count, beginning, around = runs_of(data[bounds[0] : bounds[-1]], bounds - bounds[0], length)
                own = doc[a + row]
                bucket = splitters.bucket(beginning, own ^ start) if splitters else np.zeros(len(row), np.int64)
                yield _rows(bucket=bucket, beginning=beginning, around=around, doc=own, start=start + shift, count=count)

    return run


def _judge_runs(splitters: Splitters):
    """Sort the anchored suffixes of a bucket and keep the runs that may repeat."""

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        beginning, around, doc, start, count = (table[name].to_numpy() for name in ("beginning", "around", "doc", "start", "count"))
        order = multikey_order([beginning, around])
        beginning, around = beginning[order], around[order]
        same_beginning, _ = _group_sizes(beginning)
        same_around, first = _group_sizes(beginning, around)
        shared = splitters.shared(beginning)
        others = (same_beginning > same_around) | shared
        for kind, chosen in ((REPEATED, same_around > 1), (OPEN, (same_around == 1) & others), (EXAMPLE, (same_around > 1) & first & others)):
            at = order[chosen]
            yield _rows(doc=doc[at], start=start[at], count=count[at], kind=np.full(len(at), kind, np.int64))

    return run


def _emit_strings(length: int, splitters: Splitters | None = None):
    """The fingerprints of all strings that start in open runs and examples."""

    def run(batches):
        for batch in batches:
            offsets, data = utf8(batch.column("text"))
            for row, (doc, runs) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("runs").to_pylist(), strict=True)):
                text = data[offsets[row] : offsets[row + 1]]
                out = []
                for each in runs:
                    start, count = each["start"], each["count"]
                    out.append((SpanHasher(text[start : start + count + length - 1]).windows(length).view(np.int64), start, each["kind"] == OPEN))
                if out:
                    prints = np.concatenate([x[0] for x in out])
                    starts = np.concatenate([x[1] + np.arange(len(x[0])) for x in out])
                    wanted = np.concatenate([np.full(len(x[0]), x[2]) for x in out])
                    bucket = splitters.bucket(prints, starts ^ doc) if splitters else np.zeros(len(prints), np.int64)
                    yield _rows(bucket=bucket, string=prints, doc=np.full(len(prints), doc), start=np.where(wanted, starts, -1))

    return run


def _judge_strings(splitters: Splitters):
    """Sort the suffixes of a bucket; keep those with an equal neighbour, or equal to a splitter."""

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        string, doc, start = (table[name].to_numpy() for name in ("string", "doc", "start"))
        order = multikey_order([string])
        string, doc, start = string[order], doc[order], start[order]
        size, _ = _group_sizes(string)
        shared = splitters.shared(string)
        chosen = ((size > 1) & (start >= 0)) | shared
        yield _rows(doc=doc[chosen], start=start[chosen], shared=np.where(shared, string, 0)[chosen], sure=(size > 1)[chosen])

    return run


REPEATS = (
    StructType()
    .add("bytes", LongType())
    .add("removed", LongType())
    .add("spans", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
    .add("kept", BinaryType())
)


def _cut(length: int, text_col: str):
    def run(batch):
        offsets, data = utf8(batch.column(text_col))
        out = []
        for row, (runs, starts) in enumerate(zip(batch.column("repeat runs").to_pylist(), batch.column("repeat starts").to_pylist(), strict=True)):
            text = data[offsets[row] : offsets[row + 1]]
            change = np.zeros(len(text) + 1, np.int64)
            for each in runs or ():
                change[each["start"]] += 1
                change[each["start"] + each["count"] + length - 1] -= 1
            if starts:
                np.add.at(change, np.array(starts), 1)
                np.add.at(change, np.array(starts) + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).reshape(-1, 2)
            spans = [{"start": int(a), "end": int(b)} for a, b in edges]
            out.append({"bytes": len(text), "removed": int(gone.sum()), "spans": spans, "kept": text[~gone].tobytes()})
        return out

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 200, key_col: str = "doc_id", text_col: str = "text", result_col: str = "repeats") -> DataFrame:
    """`docs` without the text but with a struct `result_col` of what is left of it.

    Every byte of the UTF-8 text is removed that lies in a string of `length` bytes which also
    starts anywhere else, in the same document or another. Fields: bytes, removed (their
    number), spans (maximal removed byte ranges) and kept (the remaining bytes; a span may
    begin or end inside a character). Strings are judged on the input, not on what is left.

    Null texts are empty; texts shorter than `length` stay whole; repeated rows repeat each
    other and lose all strings of that length. An empty table stays empty.
    """
    docs = without(docs, result_col).withColumn("repeat doc", F.xxhash64(key_col, text_col))
    texts = docs.select(F.col("repeat doc").alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    few = F.pmod("doc", F.lit(SAMPLED)) == 0

    run_type = "bucket long, beginning long, around long, doc long, start long, count long"
    splitters = _place_splitters(texts.where(few).mapInArrow(_emit_runs(length), run_type), "beginning")
    runs = texts.mapInArrow(_emit_runs(length, splitters), run_type).repartition(splitters.buckets, "bucket")
    judged = stored(runs.mapInArrow(_judge_runs(splitters), "doc long, start long, count long, kind long"))

    runs_by_doc = lambda rows: rows.groupBy("doc").agg(F.collect_set(F.struct("start", "count", "kind")).alias("runs"))
    open_texts = texts.join(runs_by_doc(judged.where(F.col("kind") != REPEATED)), "doc").select("doc", "text", "runs")
    string_type = "bucket long, string long, doc long, start long"
    splitters = _place_splitters(open_texts.where(few).mapInArrow(_emit_strings(length), string_type), "string")
    strings = open_texts.mapInArrow(_emit_strings(length, splitters), string_type).repartition(splitters.buckets, "bucket")
    equal = stored(strings.mapInArrow(_judge_strings(splitters), "doc long, start long, shared long, sure boolean"))
    # Strings equal to a splitter may have their equals in another bucket; only those are joined.
    across = equal.where("shared != 0").groupBy("shared").agg(F.count("*").alias("n")).where("n > 1").select("shared")
    wanted = equal.where("start >= 0")
    alone = wanted.where("not sure and shared != 0").join(across, "shared", "left_semi")
    starts = wanted.where("sure").select("doc", "start").union(alone.select("doc", "start")).groupBy("doc").agg(F.collect_set("start").alias("repeat starts"))
    whole = runs_by_doc(judged.where(F.col("kind") == REPEATED)).withColumnRenamed("runs", "repeat runs")
    found = whole.join(starts, "doc", "full").withColumnRenamed("doc", "repeat doc")
    cut = add_by_batch(docs.join(found, "repeat doc", "left"), result_col, REPEATS, _cut(length, text_col))
    return without(cut, text_col, "repeat doc", "repeat runs", "repeat starts")
