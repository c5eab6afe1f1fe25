"""Score documents for toxic language by their words, also misspelled or inflected ones.

A lexicon of terms and word stems is learned from labelled documents. Its trie is run
together with a Levenshtein automaton, so one pass over the letters of a word tells whether
it is a term, starts with a stem, or is one edit away from a term. The words around a match
tell whether the term is used or only quoted. A logistic model weighs the counts.
"""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from paddock.llm.columns import add_by_batch, stored, without

_WORD = re.compile(r"[^\W_](?:[^\W_]|[@$*0-9](?=[^\W_]))*")
#: The same words for Spark's own functions: what stands between them.
_BETWEEN = r"[^\p{L}\p{N}]+"
#: Words near a term that mention it instead of using it.
_MENTIONS = frozenset("said says called quote quoted quotes word term wrote writes dit mot terme sagte wort begriff dijo palabra".split())
_QUOTES = frozenset("\"“”„«»‹›")
#: Words on either side of a match that make its context.
CONTEXT = 5

#: How many times as frequent in toxic documents a term must be.
LEAST_RATIO = 20

#: Numbers behind a score: terms used, stems used, near misses used, those quoted, and words.
FEATURES = 5


class FuzzyLexicon:
    """Decides for a word whether it is a term ("term"), starts with a stem ("stem"), or is
    one insertion, deletion or substitution away from a term of five letters or more ("near").

    States pair trie nodes with the edits spent to reach them. They are built when a word
    first needs them and then kept, which makes a lookup one dictionary access per letter.
    """

    def __init__(self, terms: dict[str, bool]):
        """terms: text and whether it is a stem."""
        self.terms = terms
        self._compile()

    def __getstate__(self):
        return {"terms": self.terms}

    def __setstate__(self, state):
        self.terms = state["terms"]
        self._compile()

    def _compile(self) -> None:
        self._next: list[dict[str, int]] = [{}]
        self._end: list[str | None] = [None]
        for term, stem in self.terms.items():
            node = 0
            for letter in term:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._end.append(None)
                node = self._next[node][letter]
            if self._end[node] != "stem":
                self._end[node] = "stem" if stem else "long term" if len(term) >= 5 else "term"
        self._letters = {letter for node in self._next for letter in node}
        self._sets: list[frozenset] = []
        self._numbers: dict[frozenset, int] = {}
        self._moves: list[dict[str, int]] = []
        self._kinds: list[str | None] = []
        self._start = self._state({(0, 0)})

    def _state(self, pairs: set[tuple[int, int]]) -> int:
        """The number of a state; a letter of the trie may be missing from the word."""
        pairs = pairs | {(child, 1) for node, edits in pairs if not edits for child in self._next[node].values()}
        least: dict[int, int] = {}
        for node, edits in pairs:
            least[node] = min(edits, least.get(node, edits))
        key = frozenset(least.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._sets)
            self._sets.append(key)
            self._moves.append({})
            ends = {(self._end[node], edits) for node, edits in key}
            self._kinds.append(
                "stem" if ("stem", 0) in ends
                else "term" if ends & {("term", 0), ("long term", 0)}
                else "near" if ("long term", 1) in ends
                else None
            )
        return self._numbers[key]

    def _move(self, state: int, letter: str) -> int:
        pairs = set()
        for node, edits in self._sets[state]:
            child = self._next[node].get(letter)
            if child is not None:
                pairs.add((child, edits))
            if not edits:
                pairs.add((node, 1))
                pairs |= {(other, 1) for other in self._next[node].values() if other != child}
        self._moves[state][letter] = number = self._state(pairs) if pairs else -1
        return number

    def kind(self, word: str) -> str | None:
        state = self._start
        for letter in word:
            if letter not in self._letters:
                letter = ""
            state = self._moves[state].get(letter) or self._move(state, letter)
            if state < 0:
                return None
            if self._kinds[state] == "stem":
                return "stem"
        return self._kinds[state]


def counts_of(text: str, lexicon: FuzzyLexicon, known: dict[str, str | None]) -> list[float]:
    """The features of a text; `known` remembers the kinds of words between calls."""
    text = text.lower()
    words = _WORD.findall(text)
    hits = set()
    for word in set(words):
        if word not in known:
            known[word] = lexicon.kind(word)
        if known[word]:
            hits.add(word)
    counts = [0.0] * (FEATURES - 1) + [float(len(words))]
    if hits:
        found = [m for m in _WORD.finditer(text)]
        for i, match in enumerate(found):
            if match[0] in hits:
                around = found[max(i - CONTEXT, 0) : i + CONTEXT + 1]
                before, after = text[around[0].start() : match.start()], text[match.end() : around[-1].end() + 1]
                quoted = bool(_QUOTES & set(before)) and bool(_QUOTES & set(after)) or any(w[0] in _MENTIONS for w in around)
                counts[3 if quoted else ("term", "stem", "near").index(known[match[0]])] += 1
    return counts


def learn_lexicon(labelled: DataFrame) -> FuzzyLexicon:
    """Terms and stems that mark toxic documents: (text, toxic) rows in, a lexicon out.

    Documents are counted per word and per word beginning of four letters or more; a
    beginning shared by three words is a possible stem. A candidate is kept if toxic documents
    hold it at least LEAST_RATIO times as often as others and if, by the likelihood ratio, not
    one of all candidates would get there by chance. Of beginnings that extend each other the most telling stays.
    """
    words = F.array_distinct(F.split(F.lower("text"), _BETWEEN))
    by_word = stored(
        labelled.select("toxic", F.explode(words).alias("word"))
        .where(F.length("word") >= 3)
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    )
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    all_bad, all_good = (totals[0] or 0), (totals[1] or 0)
    if not all_bad:
        return FuzzyLexicon({})
    lengths = F.sequence(F.lit(4), F.greatest(F.length("word"), F.lit(4)))
    stems = (
        by_word.where(F.length("word") >= 4)
        .select(F.explode(F.transform(lengths, lambda n: F.substring("word", F.lit(1), n))).alias("word"), "bad", "good")
        .groupBy("word")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("kinds"))
        .where("kinds >= 3")
        .select("word", "bad", "good", F.lit(True).alias("stem"))
    )
    share = all_bad / (all_bad + all_good)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    both = F.col("bad") + F.col("good")
    evidence = part(F.col("bad"), both * share) + part(F.col("good"), both * max(1 - share, 1e-9))
    times = ((F.col("bad") + 0.5) / (all_bad + 1)) / ((F.col("good") + 0.5) / (all_good + 1))
    chosen = (
        by_word.select("word", "bad", "good", F.lit(False).alias("stem"))
        .unionByName(stems)
        .withColumn("evidence", evidence)
        .where((F.col("bad") >= 3) & (times >= LEAST_RATIO) & (F.col("evidence") > math.log(by_word.count() + 1) + 1))
        .orderBy(F.desc("evidence"), F.desc(F.length("word")), "word", "stem")
        .collect()
    )
    terms: dict[str, bool] = {}
    beginnings: set[str] = set()
    for row in chosen:
        word = row["word"]
        starts = [word[:n] for n in range(1, len(word) + 1)]
        if any(terms.get(start) for start in starts) or (row["stem"] and word in beginnings):
            continue
        terms[word] = row["stem"]
        beginnings.update(starts)
    return FuzzyLexicon(terms)


def _term_counts(docs: DataFrame, lexicon: FuzzyLexicon, text_col: str, name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batch):
        known: dict[str, str | None] = {}
        return [counts_of(text or "", shared.value, known) for text in batch.column(text_col).to_pylist()]

    return add_by_batch(docs, name, ArrayType(DoubleType()), run)


class ToxicityModel:
    """A lexicon with the weights of a logistic model over the counts of its matches."""

    def __init__(self, lexicon: FuzzyLexicon, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights

    def score(self, docs: DataFrame, text_col: str = "text", result_col: str = "toxicity") -> DataFrame:
        """`docs` with the probability that each text is toxic. Null texts count as empty."""
        counts = f"{result_col} counts"
        scored = _term_counts(without(docs, result_col), self.lexicon, text_col, counts)
        total: Column = F.lit(float(self.weights[0]))
        for i, weight in enumerate(self.weights[1:]):
            total = total + F.log1p(F.col(f"`{counts}`")[i]) * float(weight)
        return scored.withColumn(result_col, 1 / (1 + F.exp(-total))).drop(counts)


def train_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 50_000, key_col: str = "doc_id") -> ToxicityModel:
    """Learn from the documents that `labels` (key, toxic 0 or 1) covers.

    Of more than `most_labels` labelled keys about that many are used, taken by a hash of the
    key. So the labels fit into every task and no text is shuffled to meet its label. Rows
    with a null key, label or text teach nothing; of several labels for a key the highest
    counts. Without toxic examples every score is the low rate that remains.
    """
    known = labels.where(f"toxic is not null and `{key_col}` is not null")
    known = known.groupBy(key_col).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    share = min(1.0, most_labels / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(key_col), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = docs.where("text is not null").select(key_col, "text").join(F.broadcast(known), key_col)
    lexicon = learn_lexicon(labelled)
    # Equal counts are one row with a weight, however many documents have them.
    rows = _term_counts(labelled, lexicon, "text", "counts").groupBy("counts", "toxic").agg(F.count("*").alias("n")).toPandas()
    x = np.ones((len(rows), FEATURES + 1))
    if len(rows):
        x[:, 1:] = np.log1p(np.stack(rows["counts"].to_numpy()))
    return ToxicityModel(lexicon, fit_logistic(x, rows["toxic"].to_numpy(np.float64), rows["n"].to_numpy(np.float64)))


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Newton's method with a small penalty; column 0 of x is the constant, n the weight of each row."""
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (n * (y - p)) - ridge * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), gradient)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights
