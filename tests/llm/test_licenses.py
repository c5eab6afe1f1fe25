"""Licence names and notices against a plain search. All texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from paddock.llm.licenses import NAMES, NOTICES, WORD, find_licenses

SCHEMA = "doc_id long, text string"


def test_names_equal_a_plain_search(spark):
    rng = random.Random(7)
    vocabulary = "gnu general public license apache cc by mit the".split()
    rows = [(i, rng.choice([" ", "-", ", "]).join(rng.choice(vocabulary).upper() for _ in range(rng.randint(0, 40)))) for i in range(300)]
    rows += rows[:40] + [(None, rows[0][1])]
    got = [(r["doc_id"], r["text"], r["licenses"]["words"], [(f["start"], f["label"]) for f in r["licenses"]["found"] if f["whole_name"]])
           for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()]
    expected = []
    for key, text in rows:
        words = re.findall(WORD, text.lower())
        places = [(i, label) for name, label in NAMES for i in range(len(words)) if words[i : i + len(name.split())] == name.split()]
        expected.append((key, text, len(words), sorted(places)))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_altered_notices(spark):
    mit = next(text for text, label in NOTICES if label == "mit")
    words = mit.split()
    extra = " ".join([*words[:9], "natural", *words[9:]])
    less = " ".join(words[:6])
    rows = [(1, f"# so\n# {mit}"), (2, f"{extra} {mit}"), (3, less), (4, " ".join(reversed(words)))]
    found = {r["doc_id"]: r["licenses"]["found"] for r in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(f["label"], f["start"], f["words"], f["share"]) for f in found[1]] == [("mit", 1, len(words), 1.0)]
    assert [(f["label"], f["start"], f["words"]) for f in found[2]] == [("mit", 0, len(words) + 1), ("mit", len(words) + 1, len(words))]
    assert found[2][0]["share"] < 1 and found[3] == found[4] == []


def test_every_notice_is_found_under_its_own_label(spark):
    rows = [(i, text) for i, (text, _) in enumerate(NOTICES)]
    for row in find_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        assert NOTICES[row["doc_id"]][1] in {f["label"] for f in row["licenses"]["found"] if not f["whole_name"]}


def test_odd_rows_and_clashing_columns(spark):
    rows = [(None, None), (1, ""), (1, ""), (2, "mit"), (3, "MIT license " * 5000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("licenses", "text_key", "word_count", "Found", "place", "gram"):
        docs = docs.withColumn(name, F.lit("mine"))
    result = find_licenses(docs)
    assert result.columns == [*[c for c in docs.columns if c != "licenses"], "licenses"]
    got = sorted((str(r["doc_id"]), r["Found"], r["licenses"]["words"], len(r["licenses"]["found"])) for r in result.collect())
    assert got == [("1", "mine", 0, 0), ("1", "mine", 0, 0), ("2", "mine", 1, 0), ("3", "mine", 10000, 5000), ("None", "mine", 0, 0)]
    assert find_licenses(docs.limit(0)).count() == 0
    assert find_licenses(docs, names=[], notices=[]).where("size(licenses.found) > 0").isEmpty()
