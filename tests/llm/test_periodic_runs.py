"""Runs of repeating words against a plain loop. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from paddock.llm.periodic_runs import RunFinder, find_periodic_runs


def plain_runs(words):
    """(start, length, period) of every run, found by trying all periods."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def made_up_words(rng):
    words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(0, 80))]
    if len(words) > 8:
        start = rng.randrange(len(words))
        period = 1 + rng.randrange((len(words) - start) // 4 + 1)
        words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        words[rng.randrange(len(words))] = rng.choice("az")
    return words


def test_runs_equal_a_plain_loop(spark):
    rng = random.Random(2)
    texts = [made_up_words(rng) for _ in range(1500)]
    docs = spark.createDataFrame([(i, " \n ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = 0
    for row in find_periodic_runs(docs.repartition(3)).collect():
        words, runs = texts[row["doc_id"]], plain_runs(texts[row["doc_id"]])
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row["periodic"]["runs"]] == runs
        assert row["periodic"]["words"] == len(words)
        assert row["periodic"]["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in gone)
        found += len(runs)
    assert found > 500


def test_odd_rows_and_a_clashing_column(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "  " * 6), (3, "a b"), (4, "x " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Periodic", F.lit(1))
    found = find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "periodic"]
    got = sorted((str(r["doc_id"]), r["periodic"]["words"], [tuple(x) for x in r["periodic"]["runs"]], r["periodic"]["collapsed"]) for r in found.collect())
    assert got == [("1", 0, [], ""), ("1", 0, [], ""), ("2", 6, [(0, 6, 1)], " "), ("3", 2, [], "a b"),
                   ("4", 200_000, [(0, 200_000, 1)], "x"), ("None", 0, [], "")]
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_a_run_of_many_periods_is_found_once():
    import numpy as np

    words = np.concatenate([np.arange(5), np.tile(np.arange(900), 6), np.tile(np.arange(30), 50)])
    assert RunFinder(words, 4, 6).find(len(words)) == [(5, 5435, 900), (5405, 6905, 30)]
