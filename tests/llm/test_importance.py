"""Importance resampling against a plain calculation. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from paddock.llm import importance
from paddock.llm.importance import draw_resembling, word_run_buckets

SCHEMA = "doc_id long, text string"


def plain_buckets(text, buckets):
    words = [w.encode() for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())]
    return len(words), [zlib.crc32(b" ".join(words[i : i + n])) % buckets for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_buckets_of_long_texts_cut_into_pieces(monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 7)
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("abÄé1 .\n", k=rng.randint(0, 60)))
        words, runs = word_run_buckets(text, 1 << 20, 3)
        expected = plain_buckets(text, 1 << 20)
        assert (words, sorted(runs)) == (expected[0], sorted(expected[1]))


def test_draw_equals_a_plain_calculation(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefg", k=3)) for _ in range(60)]
    texts = [" ".join(rng.choices(vocabulary[20 * (i % 2) :], k=rng.randint(0, 60))) for i in range(400)] + [None, "", texts_like(vocabulary)]
    target = [" ".join(rng.choices(vocabulary[40:], k=50)) for _ in range(10)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("features", F.lit("mine"))
    got = {r["doc_id"]: tuple(r["importance"]) for r in draw_resembling(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10, buckets=500).collect()}

    described = [plain_buckets(text, 500) for text in texts]
    corpus = Counter(b for _, runs in described for b in runs)
    wanted = Counter(b for text in target for b in plain_buckets(text, 500)[1])
    s, t = corpus.total() + 500, wanted.total() + 500
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(500)]
    expected = {}
    for key, (words, runs) in enumerate(described):
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in runs)
        expected[key] = [words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    long = sorted((k for k, row in expected.items() if row[0] >= 20), key=lambda k: (-expected[k][3], k))
    for place, key in enumerate(long[: len(long) // 10]):
        expected[key][4] = place + 1
    assert got == {key: tuple(row) for key, row in expected.items()}


def texts_like(vocabulary):
    return " ".join(vocabulary[40:]) * 50


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (2, None)], SCHEMA)
    nothing = docs.limit(0)
    rows = draw_resembling(docs, nothing, percent=100).collect()
    assert sorted(r["importance"]["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert draw_resembling(nothing, docs).count() == 0
