"""Find near-duplicate documents with order-aware min-hashing.

A text is seen as its runs of five words, each labelled with how often it occurred before.
A sketch takes the two labelled runs of smallest hash and keeps them in text order, so texts
share sketches when they share runs in the same order. Texts that share a sketch are
compared with a leader, and a banded alignment of their runs decides. Where that leaves
doubt, as among texts on a common template, a prefix filter over the rarest runs finds every
pair that can still be similar.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from paddock.llm.columns import add_by_batch, checkpoint_folder, without
from paddock.llm.textbytes import WORD_BYTES, SpanHasher, mix, row_groups, token_spans, utf8
from paddock.operators.graph import groups
from paddock.sources.rounds import Rounds

#: Words of a run.
RUN = 5
#: Sketches of a text. Texts of similarity 0.8 share one with probability 0.64, so a pair
#: misses all sixteen once in ten million times.
SKETCHES = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def labelled_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, begins, again): the labelled word runs of each row, where the rows begin among
    them, and how often each run occurred before in its row.

    A text of one to four words has one run, a text without words has one run of its own.
    """
    letters = WORD_BYTES[data]
    starts, ends, first = token_spans(letters != 32, offsets)
    words = SpanHasher(letters).spans(starts, ends)
    counts = np.diff(first)
    runs = np.maximum(counts - RUN + 1, 1)
    begins = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(begins[-1]) - begins[row] + first[row]
    stop = first[row + 1]
    padded = np.concatenate([words, np.zeros(1, np.uint64)])
    with np.errstate(over="ignore"):
        hashes = np.zeros(len(at), np.uint64)
        for step in range(RUN):
            place = at + step
            hashes = hashes * _FACTOR + np.where(place < stop, padded[np.minimum(place, len(words))], np.uint64(1))
        hashes = mix(hashes)
        # The occurrence number of equal runs of one row, in text order.
        own = hashes ^ mix(row.astype(np.uint64), 5)
        order = np.argsort(own, kind="stable")
        new = np.concatenate([[True], own[order][1:] != own[order][:-1]])
        since = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        seen = np.empty(len(order), np.uint64)
        seen[order] = since.astype(np.uint64)
        return hashes + seen * _FACTOR, begins, seen


def sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCHES hashes for each row."""
    runs, begins, _ = labelled_runs(data, offsets)
    rows = len(offsets) - 1
    row = np.repeat(np.arange(rows), np.diff(begins))
    out = np.empty((rows, SKETCHES), np.uint64)
    highest = np.uint64(0xFFFFFFFFFFFFFFFF)
    for number in range(SKETCHES):
        ranks = mix(runs, number)
        places = []
        for _ in range(2):
            smallest = np.minimum.reduceat(ranks, begins[:-1])
            found = np.flatnonzero(ranks == smallest[row])
            found = found[np.concatenate([[True], row[found][1:] != row[found][:-1]])]
            places.append(found)
            ranks[found] = highest
        early, late = np.minimum(*places), np.maximum(*places)
        with np.errstate(over="ignore"):
            out[:, number] = mix(runs[early] * _FACTOR + runs[late], number)
    return out


def _sketch_batch(text_col: str):
    def run(batch):
        offsets, data = utf8(batch.column(text_col))
        parts = [sketches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in row_groups(offsets)]
        return list(np.concatenate(parts).view(np.int64)) if parts else []

    return run


def alignment_similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Different runs that two texts share in the same order, as a share of all their runs.

    Only runs near the diagonal can belong to an alignment of `least` or more, so others are
    ignored: the result is exact from `least` upwards.
    """
    total = len(one) + len(other)
    _, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    band = total * (1 - least) / (1 + least) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    if len(i) < least * (total - len(i)):
        return 0.0
    j = j[np.argsort(i)]
    shared = len(j)
    if np.any(np.diff(j) < 0):  # the longest rising chain
        tails: list[int] = []
        for place in j.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        shared = len(tails)
    return shared / (total - shared)


def _close_pairs(least: float):
    def runs_of(column: pa.Array) -> list[np.ndarray]:
        offsets, data = utf8(column)
        rows: list[np.ndarray] = []
        for a, b in row_groups(offsets):
            runs, begins, again = labelled_runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            rows += [runs[x:y][again[x:y] == 0] for x, y in zip(begins, begins[1:])]
        return rows

    def run(batches):
        for batch in batches:
            pairs = zip(runs_of(batch.column("text_a")), runs_of(batch.column("text_b")), strict=True)
            close = pa.array([alignment_similarity(one, other, least) >= least for one, other in pairs], pa.bool_())
            yield batch.select(["a", "b"]).filter(close)

    return run


class _Classes:
    """The groups of similar texts found so far, and the tables that lead to them."""

    def __init__(self, tables: Rounds, least: float):
        self.tables, self.least = tables, least
        self.texts: DataFrame | None = None
        #: (node, root): classes stand for the links that made them.
        self.roots: DataFrame | None = None

    def of(self, rows: DataFrame) -> DataFrame:
        """`rows` with the `root` of their `id`."""
        return rows.join(self.roots, F.col("id") == F.col("node"), "left").select(*rows.columns, F.coalesce("root", "id").alias("root"))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose texts are not in one class yet."""
        a, b = self.roots.toDF("a", "root_a"), self.roots.toDF("b", "root_b")
        roots = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
        return pairs.join(a, "a", "left").join(b, "b", "left").where(roots).select("a", "b")

    def compare(self, pairs: DataFrame) -> None:
        """Align the texts of the pairs, and join the classes of those that are similar enough."""
        sides = pairs.join(self.texts.toDF("a", "text_a"), "a").join(self.texts.toDF("b", "text_b"), "b")
        links = self.tables.keep("links", sides.select("a", "b", "text_a", "text_b").mapInArrow(_close_pairs(self.least), "a long, b long"))
        if self.roots is None:
            self.roots = groups(links, self.tables).toDF("node", "root")
        elif not links.isEmpty():
            self.roots = groups(links.union(self.roots), self.tables).toDF("node", "root")


def _different_runs(batches):
    """The different runs of each text, with their number."""
    for batch in batches:
        offsets, data = utf8(batch.column("text"))
        ids = batch.column("id").to_numpy()
        for a, b in row_groups(offsets):
            runs, begins, again = labelled_runs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            new = again == 0
            counts = np.add.reduceat(new.astype(np.int64), begins[:-1])
            columns = [runs[new].view(np.int64), np.repeat(ids[a:b], counts), np.repeat(counts, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["run", "id", "n"])


def _rare_runs(texts: DataFrame, least: float) -> DataFrame:
    """(run, id, n, at): the runs by which a text can meet a similar one, `at` rarer ones before each.

    The runs of a text are ordered from rare to common. If the first run that two texts share
    has more than a share of 1 - `least` of either text before it, they are not similar.
    """
    runs = texts.mapInArrow(_different_runs, "run long, id long, n long")
    common = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = runs.join(common, "run").groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "run"))).alias("runs"))
    alone = F.col("n") - F.size("runs")
    return (
        ordered.select("id", "n", alone.alias("alone"), F.posexplode(F.slice("runs", 1, F.greatest(F.lit(0), F.ceil((1 - least) * F.col("n")) + 1 - alone).cast("int"))))
        .select("col.run", "id", "n", (F.col("alone") + F.col("pos")).alias("at"))
    )


def _can_be_similar(least: float) -> Column:
    """Whether enough runs are left in both texts `x` and `y` from a shared run onwards."""
    needed = (F.col("x.n") + F.col("y.n")) * (least / (1 + least)) - 1e-6
    return (F.col("x.n") - F.col("x.at") >= needed) & (F.col("y.n") - F.col("y.at") >= needed)


def _complete(classes: _Classes, texts: DataFrame) -> None:
    """Link all pairs of `texts` that are similar.

    The texts of a rare run are first compared with the one that has least of its own, then
    every pair that is still apart. One text of a similar pair has at most a share of
    (1 - `least`) / (1 + `least`) before the run, so only such texts are paired with all others.
    """
    least, tables = classes.least, classes.tables
    rare = tables.keep("rare", _rare_runs(texts, least))
    text = F.struct("id", "n", "at", "root")
    centre = F.min_by(text, F.struct(F.col("at") / F.col("n"), "id")).alias("y")

    def with_centres() -> DataFrame:
        """Texts outside the class of the centre of their run."""
        placed = classes.of(rare)
        centres = placed.groupBy("run").agg(centre, F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        return placed.select("run", text.alias("x")).join(centres.select("run", "y"), "run").where("x.root != y.root")

    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    compared = tables.keep("compared", with_centres().where(_can_be_similar(least)).select(*pair).distinct())
    classes.compare(compared)

    apart = tables.keep("apart", with_centres().select("run", "x"))
    every = classes.of(rare).select("run", text.alias("y"))
    few_before = lambda side: F.col(f"{side}.at") <= F.col(f"{side}.n") * ((1 - least) / (1 + least)) + 1e-6
    met = apart.where(few_before("x")).join(every, "run").unionByName(apart.join(every.where(few_before("y")), "run"))
    pairs = met.where((F.col("x.root") != F.col("y.root")) & _can_be_similar(least)).select(*pair).distinct()
    classes.compare(pairs.join(compared, ["a", "b"], "left_anti"))


def find_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, key_col: str = "doc_id", text_col: str = "text", result_col: str = "class_id"
) -> DataFrame:
    """`docs` with the class of each document: the smallest key among its near-duplicates.

    A second column, `result_col` with "_text" added, is a number that differs between classes
    even where unrelated documents repeat a key.

    Two texts are linked if they share at least `similarity` of their different five-word runs
    in the same order; letter case and punctuation do not count. Classes are the connected groups.

    Equal texts are one node however many documents have them. The texts that share a sketch
    are compared with the one among them that shares most sketches with others and has most
    exact copies, usually the original. Texts still in different classes are then compared with another
    member for each sketch they share. So work grows with the number of copies, not pairs.
    Where texts of different classes still share a sketch, all pairs are compared that share
    one of their rarest runs and are long enough from there on to be similar.

    Null and empty texts, and texts without words, form one class. Repeated rows are in the
    same class. A class whose keys are all null has a null class. An empty table stays empty.
    """
    checkpoint_folder(docs.sparkSession)
    tables = Rounds(docs.sparkSession)
    docs = without(docs, result_col, f"{result_col}_text").withColumn("near text", F.xxhash64(F.coalesce(text_col, F.lit(""))))
    nodes = docs.select(F.col("near text").alias("id"), F.col(key_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    keys = nodes.groupBy("id").agg(F.min("key").alias("key"), F.count("*").alias("copies"))

    sketched = add_by_batch(nodes.select("id", "text"), "sketches", ArrayType(LongType()), _sketch_batch("text"))
    buckets = sketched.select(F.explode("sketches").alias("sketch"), "id").distinct()
    sizes = buckets.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1")
    shared = tables.keep("shared", buckets.join(sizes, "sketch"))
    ranks = shared.groupBy("id").agg(F.sum("size").alias("shares")).join(keys, "id")
    first_rows = ranks.select(F.col("id").alias("node"), F.col("key").alias("node_key"))
    classes = _Classes(tables, similarity)
    classes.texts = tables.keep("texts", nodes.join(first_rows, (F.col("id") == F.col("node")) & F.col("key").eqNullSafe(F.col("node_key"))).select("id", "text"))

    # Most copies are settled by the one leader with whom they share most sketches.
    leaders = shared.join(ranks, "id").groupBy("sketch").agg(F.max(F.struct("shares", "copies", "id"))["id"].alias("b"))
    met = shared.join(leaders, "sketch").where("id != b").groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("sketches"))
    pairs = tables.keep("pairs", met)
    closest = pairs.groupBy("a").agg(F.max(F.struct("sketches", "b"))["b"].alias("b"))
    classes.compare(closest)
    classes.compare(classes.apart(pairs.join(closest, ["a", "b"], "left_anti")))

    placed = classes.of(shared.select("sketch", "id"))
    open_buckets = placed.groupBy("sketch").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.max(F.struct(F.xxhash64("sketch", "id").alias("h"), "id", "root")).alias("other")
    ).where("low != high")
    more = placed.join(open_buckets, "sketch").where("root != other.root").select(F.col("id").alias("a"), F.col("other.id").alias("b")).distinct()
    classes.compare(more.join(pairs, ["a", "b"], "left_anti"))

    placed = classes.of(shared.select("sketch", "id"))
    mixed = placed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    unsure = tables.keep("unsure", placed.join(mixed, "sketch", "left_semi").select("id").distinct())
    if not unsure.isEmpty():
        _complete(classes, classes.texts.join(unsure, "id", "left_semi"))

    rooted = classes.of(keys.select("id", "key"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias(result_col))
    found = tables.keep("found", rooted.join(smallest, "root").select(F.col("id").alias("near text"), result_col, F.col("root").alias(f"{result_col}_text")))
    tables.only("found")
    return docs.join(found, "near text").drop("near text")
