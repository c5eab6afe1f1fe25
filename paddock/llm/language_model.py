"""Score texts with a class-based bigram model learned from the corpus.

Words are sorted into classes by the company they keep. The most frequent words are assigned
by exchange: each moves to the class that makes the words around it most likely, until few
move. Every other word that is seen often enough then joins the class whose words follow the
same classes. The probability of a word is that of its class after the class before it, times
that of the word within its class. The number of classes grows with the vocabulary.

Counts and classes of words are tables. Workers hold those of the most frequent words, which
make up most of any text; the others are joined.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from paddock.llm.columns import add_by_batch, stored, unused, without
from paddock.llm.textbytes import SpanHasher, row_groups, token_spans, utf8

#: Words that choose their classes by exchange, and words whose counts and classes workers hold.
EXCHANGED_WORDS = 8_192
HELD_WORDS = 200_000
#: Occurrences from which on a word has a class by its company.
LEAST_COUNT = 3
#: Rounds of exchange. Half of the words may move in each.
ROUNDS = 12

#: Class of the end of a text, and of words too rare for another class.
END, RARE = 0, 1
_END_ID, _OTHER_ID = 0, 1 + EXCHANGED_WORDS
_IDS = 2 + EXCHANGED_WORDS
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def class_count(words: int) -> int:
    """Classes for a vocabulary: its fourth root, with those of ends and rare words on top."""
    return 2 + max(8, round(words**0.25))


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of the words of each row, A-Z as a-z, split at white space."""
    letters = _LOWER[data]
    starts, ends, first = token_spans(~_SPACE[letters], offsets)
    return SpanHasher(letters).spans(starts, ends).view(np.int64), first


def _pieces(column: pa.Array):
    offsets, data = utf8(column)
    for a, b in row_groups(offsets, 1 << 21):
        yield a, b, *words_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])


def _rows(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def _joined(pieces, least: int = 1 << 19):
    """Lists of equally long arrays, joined until they have `least` values: more of these are equal then."""
    held, size = [], 0
    for arrays in pieces:
        held.append(arrays)
        size += len(arrays[0])
        if size >= least:
            joined, held, size = [np.concatenate(column) for column in zip(*held)], [], 0
            yield joined
    if held:
        yield [np.concatenate(column) for column in zip(*held)]


def _count_words(batches):
    for (words,) in _joined([words] for batch in batches for _, _, words, _ in _pieces(batch.column(0))):
        word, count = np.unique(words, return_counts=True)
        yield _rows(word=word, n=count)


@dataclass
class HeldWords:
    """The words that workers hold, sorted by hash: counts, exchange ids and classes."""

    words: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    classes: np.ndarray

    def places(self, words: np.ndarray) -> np.ndarray:
        """Where each word stands, or -1."""
        if not len(self.words):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1)

    def values(self, name: str, at: np.ndarray, missing: int) -> np.ndarray:
        """What is known of the words at some places."""
        return np.where(at < 0, missing, getattr(self, name)[at]) if len(self.words) else np.full(len(at), missing)


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values with an end after each row, the value before each, and where the ends are."""
    full = np.insert(values, first[1:], end)
    return full, np.concatenate([[end], full[:-1]]), first[1:] + np.arange(len(first) - 1)


def _count_pairs(held):
    """How often each exchange id follows each other one in the texts."""

    def steps(batches):
        for batch in batches:
            for _, _, words, first in _pieces(batch.column(0)):
                full, before, _ = _with_ends(held.value.values("ids", held.value.places(words), _OTHER_ID), first, _END_ID)
                yield [before * _IDS + full]

    def run(batches):
        for (codes,) in _joined(steps(batches)):
            code, count = np.unique(codes, return_counts=True)
            yield _rows(a=code // _IDS, b=code % _IDS, n=count)

    return run


def _count_steps(held):
    """How often each class follows each other one in the texts.

    A word that workers do not hold stands for its class: `a_open` and `b_open` tell where.
    """

    def run(batches):
        for batch in batches:
            for _, _, words, first in _pieces(batch.column(0)):
                at = held.value.places(words)
                own = held.value.values("classes", at, RARE)
                full, before, _ = _with_ends(np.where(at < 0, words, own), first, END)
                is_open, was_open, _ = _with_ends(at < 0, first, False)
                known = ~(is_open | was_open)
                code, count = np.unique(before[known] << 32 | full[known], return_counts=True)
                no = np.zeros(len(code), bool)
                yield _rows(a=code >> 32, b=code & 0xFFFFFFFF, a_open=no, b_open=no, n=count)
                yield _rows(a=before[~known], b=full[~known], a_open=was_open[~known], b_open=is_open[~known], n=np.ones((~known).sum(), np.int64))

    return run


def _class_steps(steps: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b, n) by class, from counted steps in which some words still stand for their class."""
    for side in ("a", "b"):
        found = steps.where(f"{side}_open").join(classes.withColumnRenamed("word", side), side, "left").withColumn(side, F.coalesce("class", F.lit(RARE)))
        steps = steps.where(f"not {side}_open").unionByName(found.select(steps.columns))
    return steps.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _count_company(held, classes: int):
    """How often each word without an exchange id follows each class, where all such words are one."""

    def company(batches):
        for batch in batches:
            for _, _, words, first in _pieces(batch.column(0)):
                at = held.value.places(words)
                _, before, ends = _with_ends(held.value.values("classes", at, RARE), first, END)
                chosen = held.value.values("ids", at, _OTHER_ID) == _OTHER_ID
                yield [words[chosen], np.delete(before, ends)[chosen]]

    def run(batches):
        for words, before in _joined(company(batches)):
            word, own = np.unique(words, return_inverse=True)
            code, count = np.unique(own * classes + before, return_counts=True)
            yield _rows(word=word[code // classes], before=code % classes, n=count)

    return run


def _neighbours(pairs: DataFrame) -> DataFrame:
    """Every id with those after (side 0) and before (side 1) it; the rows of an id lie together."""
    after = F.struct(F.col("a").alias("word"), F.lit(0).alias("side"), F.col("b").alias("other"), "n")
    before = F.struct(F.col("b").alias("word"), F.lit(1).alias("side"), F.col("a").alias("other"), "n")
    return pairs.select(F.inline(F.array(after, before))).repartition("word")


def _sum_by_class(classes: np.ndarray, size: int):
    """The neighbours of each id, added up by class."""

    def run(batches):
        sums = np.zeros(_IDS * 2 * size, np.int64)
        for batch in batches:
            word, side, other, n = (column.to_numpy() for column in batch.columns)
            np.add.at(sums, (word * 2 + side) * size + classes[other], n)
        place = np.flatnonzero(sums)
        yield _rows(place=place, n=sums[place])

    return run


def _around(neighbours: DataFrame, classes: np.ndarray, size: int) -> np.ndarray:
    """How often each id stands before (0) and after (1) each class."""
    sums = neighbours.mapInArrow(_sum_by_class(classes, size), "place long, n long").toArrow()
    around = np.zeros(_IDS * 2 * size)
    np.add.at(around, sums["place"].to_numpy(), sums["n"].to_numpy())
    return around.reshape(_IDS, 2, size)


def exchange_classes(pairs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(class of each id, counts of class pairs) from counted pairs (a, b, n) of ids.

    The neighbours of an id are brought together once. In every round tasks add them up by class,
    so what comes back has a few rows for each exchanged word, whatever the corpus.
    """
    neighbours = stored(_neighbours(pairs))
    classes = 2 + np.arange(_IDS) % (size - 2)
    classes[[_END_ID, _OTHER_ID]] = END, RARE
    for number in range(ROUNDS + 1):
        around = _around(neighbours, classes, size)
        totals = around[:, 1].sum(1)
        moves = np.zeros((size, size))
        np.add.at(moves, classes, around[:, 0])
        if number == ROUNDS:
            break
        logs, sizes = np.log(moves + 0.1), np.log(moves.sum(1) + 1)
        fit = around[:, 0] @ logs.T + around[:, 1] @ logs - 2 * totals[:, None] * sizes
        fit[:, [END, RARE]] = -np.inf
        turn = (np.arange(_IDS) * 2654435761 >> 7) % 2 == number % 2
        moving = turn & (fit.argmax(1) != classes) & (totals > 0)
        moving[[_END_ID, _OTHER_ID]] = False
        if number and totals[moving].sum() < 0.001 * totals.sum():
            break
        classes = np.where(moving, fit.argmax(1), classes)
    return classes, moves


def _join_company(moves: np.ndarray):
    """The class of each word given how often it follows each class (an array by class)."""
    logs = np.log(moves + 0.1) - np.log(moves.sum(0) + 1)

    def run(batches):
        for batch in batches:
            company = batch.column("company")
            counts = np.zeros((len(batch), len(logs)))
            entries = company.flatten()
            counts[pc.list_parent_indices(company).to_numpy(), entries.field("before").to_numpy()] = entries.field("n").to_numpy()
            fit = counts @ logs
            fit[:, [END, RARE]] = -np.inf
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(fit.argmax(1))], ["word", "class"])

    return run


@dataclass
class ClassModel:
    """Log10 probabilities of a class after another, and of words within their class.

    A word of n occurrences has probability n / size in its class. Rare words share theirs with
    those never seen: (n + 1) / size, where the size counts one more for every rare word and one
    for all unseen ones.
    """

    held: HeldWords
    moves: np.ndarray
    sizes: np.ndarray
    end_count: int

    def within(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.log10(np.maximum(counts + (classes == RARE), 1)) - np.log10(self.sizes)[classes]

    def score(self, column: pa.Array) -> list[dict]:
        """Scores of each text without the words that workers do not hold.

        Those are listed with the class before and after each, -1 where that word is not held either.
        """
        out = []
        for a, b, words, first in _pieces(column):
            at = self.held.places(words)
            missing = at < 0
            counts = np.where(missing, 0, self.held.counts[at]) if len(self.held.counts) else np.zeros(len(words), np.int64)
            own = np.where(missing, RARE, self.held.classes[at]) if len(self.held.classes) else np.full(len(words), RARE)
            full, before, ends = _with_ends(np.where(missing, -1, own), first, END)
            steps = np.where((before < 0) | (full < 0), 0.0, self.moves[before, full])
            word_before, word_after = np.delete(before, ends), np.delete(np.append(full[1:], END), ends)
            terms = np.where(missing, 0.0, np.delete(steps, ends) + self.within(own, counts))
            model, base = np.concatenate([[0], np.cumsum(terms)]), np.concatenate([[0], np.cumsum(np.log10(counts + 1.0))])
            known = np.concatenate([[0], np.cumsum(counts > 0)])
            rare = np.flatnonzero(missing)
            rare_first = np.searchsorted(rare, first)
            for row in range(b - a):
                low, high = first[row], first[row + 1]
                listed = rare[rare_first[row] : rare_first[row + 1]]
                out.append(
                    {
                        "tokens": int(high - low + 1),
                        "known": int(known[high] - known[low] + (self.end_count > 0)),
                        "base": float(base[high] - base[low] + np.log10(self.end_count + 1)),
                        "score": float(model[high] - model[low] + steps[ends[row]]),
                        "rare": words[listed],
                        "before": word_before[listed].astype(np.int32),
                        "after": word_after[listed].astype(np.int32),
                    }
                )
        return out


SCORES = (
    StructType().add("tokens", "long").add("known", "long").add("base", "double").add("score", "double")
    .add("rare", ArrayType(LongType())).add("before", ArrayType(IntegerType())).add("after", ArrayType(IntegerType()))
)


def _most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """The `most` words of highest count, ties by hash."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    reached = np.cumsum(by_count["words"].to_numpy())
    whole = int(np.searchsorted(reached, most, "right"))
    tied = int(by_count["n"][whole].as_py()) if whole < len(reached) else 0
    room = most - (int(reached[whole - 1]) if whole else 0)
    top = counts.where(F.col("n") > tied).union(counts.where(F.col("n") == tied).orderBy("word").limit(room))
    return top.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def learn_classes(texts: DataFrame, counts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a corpus, and the table (word, class) of all words that found a class."""
    spark = texts.sparkSession
    context = spark.sparkContext
    vocabulary = counts.agg(F.count("*"), F.count_if(F.col("n") >= LEAST_COUNT)).first()
    size = class_count(vocabulary[1])
    top = _most_frequent(counts, HELD_WORDS)
    order = np.argsort(top["word"].to_numpy())
    place = np.arange(len(top))[order]
    words, often = top["word"].to_numpy()[order], top["n"].to_numpy()[order]
    ids = np.where((place < EXCHANGED_WORDS) & (often >= LEAST_COUNT), place + 1, _OTHER_ID)
    held = HeldWords(words, often, ids, np.full(len(top), RARE))

    pairs = texts.mapInArrow(_count_pairs(context.broadcast(held)), "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    by_id, moves = exchange_classes(pairs, size)
    held.classes = by_id[held.ids]

    company = texts.mapInArrow(_count_company(context.broadcast(held), size), "word long, before long, n long")
    eligible = counts.where(F.col("n") >= LEAST_COUNT).select("word")
    grouped = (
        company.groupBy("word", "before").agg(F.sum("n").alias("n")).join(eligible, "word", "left_semi")
        .groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("company"))
    )
    exchanged = spark.createDataFrame(pa.table({"word": held.words[held.ids != _OTHER_ID], "class": held.classes[held.ids != _OTHER_ID]}))
    classes = stored(grouped.mapInArrow(_join_company(moves), "word long, class long").union(exchanged))

    own = spark.createDataFrame(pa.table({"word": held.words}))
    found = classes.join(F.broadcast(own), "word").toArrow()
    held.classes = np.full(len(top), RARE)
    held.classes[np.searchsorted(held.words, found["word"].to_numpy())] = found["class"].to_numpy()

    sizes = np.zeros(size)
    sizes[END] = 1
    for row in counts.join(classes, "word", "left").groupBy(F.coalesce("class", F.lit(RARE))).agg(F.sum("n"), F.count("*")).collect():
        sizes[row[0]] = row[1] + (row[2] if row[0] == RARE else 0)
    sizes[RARE] += 1
    moves = np.full((size, size), 0.1)
    kinds = "a long, b long, a_open boolean, b_open boolean, n long"
    counted = texts.mapInArrow(_count_steps(context.broadcast(held)), kinds).groupBy("a", "b", "a_open", "b_open").agg(F.sum("n").alias("n"))
    for row in _class_steps(stored(counted), classes).collect():
        moves[row["a"], row["b"]] += row["n"]
    moves[:, sizes == 0] = 0  # classes without words
    return ClassModel(held, np.log10(np.maximum(moves / moves.sum(1, keepdims=True), 1e-300)), np.maximum(sizes, 1), 0), classes


def score_texts(docs: DataFrame, is_training: Column, text_col: str = "text", result_col: str = "language") -> DataFrame:
    """`docs` without the text but with a struct `result_col` of scores.

    Fields: tokens (words and one end of text), known (those that occur in training texts),
    train_tokens, base (log10 probability by single word counts, one added to each) and score
    (log10 probability by the class model). All rows for which `is_training` holds are
    counted. A null or empty text is one end. Repeated rows count as often as they occur.
    Without training texts every word is unknown.
    """
    docs = without(docs, result_col)
    texts = docs.where(F.coalesce(is_training, F.lit(False))).select(text_col)
    counts = stored(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    end_count = texts.count()
    distinct, word_tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    train_tokens = word_tokens + end_count
    model, classes = learn_classes(texts, counts)
    model.end_count = end_count

    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = add_by_batch(docs, result_col, SCORES, lambda batch: shared.value.score(batch.column(text_col)))
    row, more = unused(docs, "row"), unused(docs, "more")
    scored = stored(without(scored, text_col).withColumn(row, F.monotonically_increasing_id()))

    # The words that workers do not hold. The table of moves has a row for each pair of classes.
    size = len(model.sizes)
    before, after = np.divmod(np.arange(size * size), size)
    moves = docs.sparkSession.createDataFrame(pa.table({
        "before": before, "class": after, "step": model.moves.ravel(), "move": model.moves.ravel() - np.log10(model.sizes)[after],
    }))
    leaving = moves.select(F.col("before").alias("class"), F.col("class").alias("after"), F.col("step").alias("leave"))
    n, own = F.coalesce("n", F.lit(0)), F.coalesce("class", F.lit(RARE))
    listed = F.posexplode(F.arrays_zip(*[f"{result_col}.{name}" for name in ("rare", "before", "after")])).alias("place", "w")
    rare = scored.select(row, listed).select(row, "place", F.col("w.rare").alias("word"), "w.before", "w.after")
    words = rare.join(counts.join(classes, "word", "left"), "word", "left").select(row, "place", "before", "after", own.alias("class"), n.alias("n"))
    # Two such words in a row: the step between them counts with the second one.
    previous = F.lag("class").over(Window.partitionBy(row).orderBy("place"))
    words = words.withColumn("before", F.when(F.col("before") < 0, previous).otherwise(F.col("before")))
    found = words.join(F.broadcast(moves), ["before", "class"]).join(F.broadcast(leaving), ["class", "after"], "left").groupBy(row).agg(F.struct(
        F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count_if(F.col("n") > 0).alias("known"),
        F.sum(F.col("move") + F.coalesce("leave", F.lit(0.0)) + F.log10(F.col("n") + F.when(F.col("class") == RARE, 1).otherwise(0))).alias("score"),
    ).alias(more))
    result = F.col(result_col)
    add = lambda name: F.coalesce(f"{more}.{name}", F.lit(0))
    per_token = float(np.log10(train_tokens + distinct + (end_count > 0) + 1))
    return scored.join(found, row, "left").withColumn(
        result_col,
        F.struct(
            result["tokens"].alias("tokens"),
            (result["known"] + add("known")).alias("known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (result["base"] + add("logs") - result["tokens"] * per_token).alias("base"),
            (result["score"] + add("score")).alias("score"),
        ),
    ).drop(row, more)
