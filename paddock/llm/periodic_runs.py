"""Find stretches of text in which the same words come round again and again.

A run is a stretch of words that repeats with some period: every word equals the one a period
before it. Runs are caught as a text grows. Each completed block of 1, 2, 4, 8, ... words
leaves a catcher that watches the words appended after it, at the distances for which the
block lies inside the first half of a square (a passage and its immediate repeat). When the
newest words equal the block, a square may have begun; squares of one period in neighbouring
blocks merge into a run. A comparison only looks back, so a batch of appended words is
compared with the catchers at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from paddock.llm.columns import add_by_batch
from paddock.llm.textbytes import mix, row_groups

_PAIR = np.uint64(0x9E3779B97F4A7C15)
_RESULT = "words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def common_length(one: np.ndarray, other: np.ndarray) -> int:
    """Number of equal values at the beginning of two arrays."""
    most, done, size = min(len(one), len(other)), 0, 64
    while done < most:
        end = min(done + size, most)
        differing = np.flatnonzero(one[done:end] != other[done:end])
        if len(differing):
            return done + int(differing[0])
        done, size = end, size * 2
    return most


def catch(blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of every aligned block that recurs at a distance its catcher watches.

    `blocks` holds the hash of the `size` words from each position on. The first half of a
    square of period 2 * size - 1 or more contains a whole aligned block, and each period
    belongs to the largest such size, so a catcher watches 2 * size distances.
    """
    nearest, distances = 2 * size - 1, 2 * size
    held = blocks[::size]
    ahead = np.zeros(len(held) * size + nearest + distances, np.uint64)
    ahead[: len(blocks)] = blocks
    watched = sliding_window_view(ahead[nearest:], distances)[::size][: len(held)]
    block, distance = np.nonzero(watched == held[:, None])
    start, period = block * size, distance + nearest
    inside = start + period < len(blocks)
    return start[inside], period[inside]


class RunFinder:
    """The runs of one array of word numbers: at least `turns` periods and `least` words long."""

    def __init__(self, words: np.ndarray, turns: int, least: int):
        self.words, self.turns, self.least = words, turns, least
        #: Period of each run by its start and end; the smallest, as periods are met in order.
        self.periods: dict[tuple[int, int], int] = {}
        #: One more than the place in `_known` of a run that covers a word.
        self._cover = np.zeros(len(words), np.int64)
        self._known = [(0, 1)]

    def find(self, longest: int) -> list[tuple[int, int, int]]:
        """(start, end, period) by start and period, for texts of at most `longest` words."""
        size, blocks = 1, mix(self.words.astype(np.uint64))
        while self.turns * (2 * size - 1) <= longest:
            self._merge(*catch(blocks, size), size)
            with np.errstate(over="ignore"):
                blocks = mix(blocks[:-size] * _PAIR + blocks[size:])
            size *= 2
        return sorted((start, end, period) for (start, end), period in self.periods.items())

    def _merge(self, start: np.ndarray, period: np.ndarray, size: int) -> None:
        # Inside a run of period p, squares of period 2p, 3p, ... say nothing new.
        ends, periods = np.array(self._known).T
        run = self._cover[start]
        new = (run == 0) | (ends[run] < start + period + size) | (period % periods[run] != 0)
        start, period = start[new], period[new]
        if not len(start):
            return
        order = np.lexsort((start, period))
        start, period = start[order], period[order]
        breaks = np.flatnonzero((np.diff(start) != size) | (np.diff(period) != 0)) + 1
        first = np.concatenate([[0], breaks])
        last = np.append(first[1:], len(start)) - 1
        # Words beyond the outer blocks can add less than a block on each side.
        longest = start[last] - start[first] + 3 * size - 2 + period[first]
        enough = longest >= np.maximum(self.least, self.turns * period[first])
        for at in first[enough]:
            self._add(int(start[at]), int(period[at]))

    def _add(self, at: int, period: int) -> None:
        words = self.words
        start = at - common_length(words[:at][::-1], words[: at + period][::-1])
        end = at + common_length(words[at:], words[at + period :]) + period
        if end - start < max(self.least, self.turns * period) or (start, end) in self.periods:
            return
        self.periods[start, end] = period
        covered = self._cover[start:end]
        covered[covered == 0] = len(self._known)
        self._known.append((end, period))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and the number of them in each text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), np.bincount(owner.filter(filled).to_numpy(), minlength=len(texts))


def _runs_of(texts: pa.Array, turns: int, least: int) -> pa.Array:
    words, counts = split_words(texts)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    # A number of its own after every text keeps runs from crossing into the next one.
    gaps = firsts[1:] + np.arange(len(counts))
    numbers = np.empty(len(words) + len(counts), np.int64)
    is_word = np.ones(len(numbers), bool)
    is_word[gaps] = False
    numbers[is_word] = words.dictionary_encode().indices.to_numpy()
    numbers[gaps] = len(words) + np.arange(len(counts))
    runs = np.array(RunFinder(numbers, turns, least).find(int(counts.max(initial=0))), np.int64).reshape(-1, 3)

    owner = np.searchsorted(gaps, runs[:, 0])
    kept = is_word.copy()
    for start, end, period in runs:
        kept[start + period : end] = False
    start = runs[:, 0] - firsts[owner] - owner
    rows = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"])
    run_offsets = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    kept_before = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], gaps])].astype(np.int32)
    left = pa.ListArray.from_arrays(pa.array(kept_before), words.filter(pa.array(kept[is_word])))
    return pa.StructArray.from_arrays(
        [pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(run_offsets), rows), pc.binary_join(left, " ")],
        ["words", "runs", "collapsed"],
    )


def find_periodic_runs(docs: DataFrame, text_col: str = "text", turns: int = 4, least: int = 6) -> DataFrame:
    """`docs` with a struct `periodic` (words, runs, collapsed) about each text.

    A run (start, length, period) counts words from 0. Its period is the smallest that fits, it
    is `turns` periods and `least` words long or longer, and no neighbouring word continues it.
    `collapsed` is the text with only the first period of each run, its words joined by spaces.

    A null or empty text has no words, no runs and an empty `collapsed`. Rows are judged one
    by one, so repeated rows give equal results; an empty table stays empty. A column named
    `periodic` is replaced.
    """

    def runs(batch: pa.RecordBatch) -> pa.Array:
        texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.string())
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())])
        parts = [_runs_of(texts[low:high], turns, least) for low, high in row_groups(ends)]
        return pa.concat_arrays(parts) if parts else []

    return add_by_batch(docs, "periodic", StructType.fromDDL(_RESULT), runs)
