"""The corpus operators against brute force, exact round trips and held-out labels.

All texts, chat turns and pages here are made up for the tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from paddock.llm import language_model, repeated_passages, top_k
from paddock.llm.chat import format_conversations, parse, read_back, render
from paddock.llm.decontaminate import find_benchmark_passages
from paddock.llm.html_text import extract_main_text, standard_model
from paddock.llm.language_model import score_texts
from paddock.llm.line_dedup import remove_repeated_lines
from paddock.llm.mix import mix_sources
from paddock.llm.near_duplicates import find_near_duplicates
from paddock.llm.repeated_passages import remove_repeated_passages
from paddock.llm.top_k import top_k_inner_products
from paddock.llm.toxicity import FuzzyLexicon, learn_lexicon, train_toxicity

DOCS = "doc_id long, text string, source string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, and odd rows: null, empty, short and repeated."""
    rng = random.Random(3)
    base = [words(rng, 90) for _ in range(12)]
    near = base[0].split()
    near[40] = "changed"
    texts = [*base, base[0], base[0], " ".join(near), base[1][:260] + words(rng, 60), "x" * 450, None, "", "one two"]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)] + [(4, base[4], "s1"), (None, base[5], None)]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_passages_equal_brute_force(docs):
    length = 50
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    expected = []
    for key, text in rows:
        gone = {b for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for b in range(i, i + length)}
        expected.append((str(key), len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone)))
    cut = remove_repeated_passages(docs.withColumn("repeats", F.lit("clash")), length)
    got = [(str(r["doc_id"]), r["repeats"]["bytes"], r["repeats"]["removed"], bytes(r["repeats"]["kept"])) for r in cut.collect()]
    assert sorted(got) == sorted(expected)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_across_buckets(spark, monkeypatch):
    """With every text in the sample, common passages become splitters and lie in several buckets."""
    monkeypatch.setattr(repeated_passages, "SAMPLED", 1)
    rng, length = random.Random(6), 40
    shared = [words(rng, 12) for _ in range(3)]
    texts = [f"{words(rng, 9)} {rng.choice(shared)} {words(rng, 9)}".encode() for _ in range(85)]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    cut = remove_repeated_passages(spark.createDataFrame([(i, t.decode()) for i, t in enumerate(texts)], "doc_id long, text string"), length)
    for row in cut.collect():
        text = texts[row["doc_id"]]
        gone = {b for i in range(len(text) - length + 1) if seen[text[i : i + length]] > 1 for b in range(i, i + length)}
        assert bytes(row["repeats"]["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_near_duplicates_share_a_class(docs):
    classes = {}
    for r in find_near_duplicates(docs).collect():
        classes.setdefault(r["class_id_text"], set()).add(r["doc_id"])
    groups = {frozenset(g) for g in classes.values() if len(g) > 1}
    assert groups == {frozenset({0, 12, 13, 14}), frozenset({5, None}), frozenset({17, 18})}
    assert find_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_on_one_template(spark):
    """All texts share 74 % of their runs; each has one partner with which it shares 82 %."""
    rng = random.Random(8)
    template = words(rng, 170)
    rows = []
    for pair in range(200):
        common = words(rng, 11)
        rows += [(2 * pair + i, f"{template} {common} {words(rng, 19)}") for i in range(2)]
    found = find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(400)}


@pytest.mark.parametrize(("shard_rows", "block_queries"), [(16_384, 4_096), (90, 7)])
def test_top_k_equals_brute_force(spark, monkeypatch, shard_rows, block_queries):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", block_queries)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(9)]
    odd = [(500, None), (510, [None] * 6), (520, [math.nan] * 6), (530, []), (540, [math.inf] * 6), (None, [1.0] * 6)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    got = {}
    for r in top_k_inner_products(vectors, F.col("vec_id") % 10 == 0).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in [i for i in whole if i % 10 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        assert got.pop(query) == [(i, -s) for s, i in scores[:5]]
    assert not got


def test_fuzzy_lexicon_finds_terms_stems_and_one_edit():
    lexicon = FuzzyLexicon({"nasty": False, "bad": False, "grim": True})
    kinds = {w: lexicon.kind(w) for w in ("nasty", "nast", "nassty", "nosty", "nsaty", "bad", "bed", "grimly", "gri", "")}
    assert kinds == {"nasty": "term", "nast": "near", "nassty": "near", "nosty": "near", "nsaty": None, "bad": "term",
                     "bed": None, "grimly": "stem", "gri": None, "": None}


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 40) + (" you nasty fool " if i % 4 == 0 else " ") + words(rng, 10), "s") for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "such a nassty one", "s")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in train_toxicity(docs, labels).score(docs).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] < 0.5
    part = train_toxicity(docs, labels, most_labels=150).score(docs).where("doc_id between 300 and 399")
    assert all((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in part.collect())
    nothing = train_toxicity(docs, labels.limit(0)).score(docs)
    assert nothing.count() == 402


def test_every_telling_term_is_learned(spark):
    rng = random.Random(4)
    bad = {"".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(4500)}
    rows = [(" ".join(sorted(bad)), 1)] * 20 + [("good day", 0)] * 20
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(lexicon.kind(word) for word in bad)


def test_benchmark_passages_and_their_places(spark):
    item = "One two three, four five six seven eight nine ten eleven."
    docs = spark.createDataFrame(
        [(1, "Ä! one TWO three four-five six seven eight nine ten; no"), (2, "one two three"), (3, None), (4, "Short item, yes"), (5, "")],
        "doc_id long, text string",
    )
    bench = spark.createDataFrame([(1, item), (2, "short ITEM"), (3, None), (4, "!!")], "item_id long, text string")
    for block_words in (200_000, 5):
        got = {r["doc_id"]: r["leaks"] for r in find_benchmark_passages(docs, bench, block_words=block_words).collect()}
        assert (got[1]["words"], got[1]["hit_words"], got[1]["items"]) == (12, 10, ["1"])
        assert [tuple(s) for s in got[1]["spans"]] == [(3, 51)]
        assert (got[4]["hit_words"], got[4]["items"]) == (2, ["2"])
        assert [got[i]["hit_words"] for i in (2, 3, 5)] == [0, 0, 0]
    assert find_benchmark_passages(docs, bench.limit(0)).where("leaks.hit_words > 0").isEmpty()


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, "Yes, it rains"), (2, f"yes {item}"), (3, item[:-11]), (4, None)], "doc_id long, text string")
    spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {1, 3, 4}


def test_later_copies_of_three_lines_go(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc\nd"), (2, "x\n a  \n\nb\nc\ny"), (3, "b\nc"), (4, None), (5, "q\nq\nq\nq"), (5, "q\nq\nq\nq"), (None, "a\nb\nc")],
        "doc_id long, text string",
    )
    got = Counter((r["doc_id"], r["text"]) for r in remove_repeated_lines(docs).collect())
    # The row without a key sorts first, so it keeps the passage.
    assert got == Counter({(1, "d"): 1, (2, "x\ny"): 1, (3, "b\nc"): 1, (4, None): 1, (5, "q\nq\nq"): 2, (None, "a\nb\nc"): 1})
    assert remove_repeated_lines(docs.limit(0)).count() == 0
    refrain = spark.createDataFrame([(1, "a\nb\na\nb\na")], "doc_id long, text string")
    assert [(r["text"], r["lines_removed"]) for r in remove_repeated_lines(refrain).collect()] == [("a\nb\na", 2)]
    many = "\n".join(f"line {i}" for i in range(150_000))
    long = spark.createDataFrame([(1, many), (2, f"top\n{many}\nend")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(long).collect()} == {1: many, 2: "top\nend"}


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy now!</div>
    <article><h1>Title</h1><p>First   para &amp; sign &#233;.<p>Second<br>line.<div class="advert">Buy again!</div>
    <script>if (a<b) "</p>"</script></article><section class=comments><p>Great post!</p></section><footer>c</footer></body></html>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div>" * 2000 + "<<>")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert got[1] == "Title\n\nFirst para & sign é.\n\nSecond line."
    assert got[2] == got[3] == ""


def test_links_and_plain_blocks_of_an_article_stay():
    page = """<html><body><nav><ul><li><a href=1>Home</a></li><li><a href=2>Shop</a></li></ul></nav><article><h1>Owls</h1>
    <p>An owl hears <a href=3>a mouse</a> under <b>deep</b> snow.</p><div>It waits.</div><p><a href=4>Feathers</a></p>
    <ul><li><a href=5>Barn owls</a></li><li><a href=6>Eagle owls</a></li></ul><div class="ad"><a href=7>Buy a lamp</a></div>
    <div>Then it flies without <a href=8>any sound</a>.</div></article><div class="footer"><a href=9>Imprint</a></div></body></html>"""
    blocks = ["Owls", "An owl hears a mouse under deep snow.", "It waits.", "Feathers", "Barn owls", "Eagle owls"]
    assert standard_model().text(page).split("\n\n") == [*blocks, "Then it flies without any sound."]


ARTICLE = """<h1>Owls</h1><p>An owl hears a mouse under deep snow, because its ears sit at different heights.</p>
<p>It waits.</p><p>Then it flies without any sound, takes the mouse and carries it home.</p>"""
OWLS = "\n\n".join(re.findall(r"<(?:p|h1)>(.*?)</", ARTICLE))


@pytest.mark.parametrize("around", [
    "<article>{}</article>", "<div>{}</div>", "<section>{}</section>", '<div class="xq7">{}</div>', "{}",
    "<table><tr><td>{}</td></tr></table>", "<div><div><div>{}</div></div></div>", "<form action=/><div>{}</div></form>",
])
def test_an_article_is_found_in_any_element(around):
    page = f"""<html><body><nav><a href=1>Home</a></nav><div class="ad">Buy a lamp.</div>{around.format(ARTICLE)}
    <div class="comments"><p>Nice owl!</p></div><footer>Owl House. All rights reserved.</footer></body></html>"""
    assert standard_model().text(page) == OWLS


def test_forms_go_and_open_choices_lose_nothing():
    form = "<form><p>Do you want to read more about owls?</p><select><option>Yes<option>No</select><input></form>"
    page = "<html><body><article>{}</article></body></html>"
    assert standard_model().text(page.format(ARTICLE + form)) == OWLS
    assert standard_model().text(page.format("<select><option>One<option>Two" + ARTICLE)) == OWLS


def test_chat_turns_survive_formatting(spark):
    texts = ["hi", "", None, "</turn>", "\\</turn>\\", '<turn role="user">\n', "\n</turn>\n<turn role=null>\nx", "end\\"]
    for text in texts:
        for role in ("user", None, 'odd "role"\n</turn>'):
            assert [(r, t) for r, t, _, _ in parse(render(role, text or "")[0])] == [(role, text or "")]
    turns = [(c, i, "assistant" if i % 2 else "user", t) for c in (1, None) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in read_back(format_conversations(frame)).collect()}
    loss = "".join(t or "" for t in texts[1::2])
    assert set(got) == {1, None} and {(r["n_turns"], r["loss_chars"]) for r in got.values()} == {(len(texts), len(loss))}
    assert format_conversations(frame.limit(0)).count() == 0


def test_sources_reach_their_shares(spark):
    rows = [(i, "t" * 50, "big" if i % 10 else "small") for i in range(4000)] + [(9000, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in mixed}
    assert counts["big"] == pytest.approx(2000, abs=250) and counts["small"] == pytest.approx(2000, abs=250)
    assert None not in counts
    assert mix_sources(docs).exceptAll(mix_sources(docs)).isEmpty()
    assert mix_sources(docs.limit(0)).count() == 0


def test_word_counts_of_the_language_model(spark, docs):
    scored = {r["doc_id"]: r["language"] for r in score_texts(docs, F.col("doc_id") < 12).collect()}
    rows = [(r["doc_id"], (r["text"] or "").split() + [None]) for r in docs.collect()]
    counts = Counter(w for i, ws in rows if i is not None and i < 12 for w in ws)
    total, different = sum(counts.values()), len(counts)
    for key, tokens in rows:
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in tokens)
        assert scored[key]["base"] == pytest.approx(base) and scored[key]["tokens"] == len(tokens)
        assert scored[key]["known"] == sum(counts[w] > 0 for w in tokens)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def sentences(spark):
    """Invented sentences whose words take turns by kind, so that classes tell more than counts."""
    rng = random.Random(2)
    kinds = [[f"{kind}{i}" for i in range(30)] for kind in ("the", "red", "cat", "eats")]
    texts = [" ".join(rng.choice(kind) for _ in range(rng.randint(1, 12)) for kind in kinds) for _ in range(600)]
    return spark.createDataFrame(list(enumerate([*texts, "only once", "", None])), "doc_id long, text string")


@pytest.mark.parametrize(("exchanged", "held", "least"), [(8192, 200_000, 0.3), (40, 70, 0.1)])
def test_class_scores(spark, sentences, monkeypatch, exchanged, held, least):
    """Held-out texts are likelier than by word counts, also where most words have to be joined."""
    for name, value in (("EXCHANGED_WORDS", exchanged), ("HELD_WORDS", held), ("_OTHER_ID", exchanged + 1), ("_IDS", exchanged + 2)):
        monkeypatch.setattr(language_model, name, value)
    rows = score_texts(sentences, F.col("doc_id") % 5 > 0).where("doc_id % 5 = 0 and language.tokens > 1").collect()
    gain = sum(r["language"]["score"] - r["language"]["base"] for r in rows) / sum(r["language"]["tokens"] for r in rows)
    assert gain > least


def test_scores_do_not_depend_on_the_words_that_workers_hold(spark, sentences, monkeypatch):
    monkeypatch.setattr(language_model, "EXCHANGED_WORDS", 20)
    scores = []
    for held in (20, 200_000):
        monkeypatch.setattr(language_model, "HELD_WORDS", held)
        scores.append({r["doc_id"]: r["language"]["score"] for r in score_texts(sentences, F.col("doc_id") % 5 > 0).collect()})
    assert scores[0] == pytest.approx(scores[1])


def test_words_of_several_batches_are_counted_together():
    batches = [pa.record_batch({"text": ["one two"]}), pa.record_batch({"text": ["two", None]})]
    assert [sorted(rows["n"].to_pylist()) for rows in language_model._count_words(batches)] == [[1, 2]]


def test_neighbours_add_up_by_class(spark):
    pairs = spark.createDataFrame([(1, 2, 5), (1, 3, 7), (2, 1, 1)], "a long, b long, n long")
    neighbours = language_model._neighbours(pairs)
    around = language_model._around(neighbours, np.where(np.arange(language_model._IDS) == 1, 2, 3), 4)
    assert around[1].tolist() == [[0, 0, 0, 12], [0, 0, 0, 1]] and around[2].tolist() == [[0, 0, 1, 0], [0, 0, 5, 0]]
    assert around.sum() == 2 * 13


def test_every_frequent_word_has_a_class(spark, monkeypatch):
    """Also those that never follow one of the most frequent words."""
    monkeypatch.setattr(language_model, "EXCHANGED_WORDS", 1)
    texts = spark.createDataFrame([("often often",)] * 9 + [("one two three",)] * 4, "text string")
    counts = spark.createDataFrame(pa.concat_tables([pa.Table.from_batches(language_model._count_words([b])) for b in texts.toArrow().to_batches()]))
    _, classes = language_model.learn_classes(texts, counts.groupBy("word").agg(F.sum("n").alias("n")))
    assert classes.count() == 4


def test_chances_of_the_next_word_sum_to_one(spark, sentences):
    texts = sentences.select("text")
    counts = spark.createDataFrame(pa.concat_tables([pa.Table.from_batches(language_model._count_words([b])) for b in texts.toArrow().to_batches()]))
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    model, classes = language_model.learn_classes(texts, counts)
    assert classes.count() == 120
    held = model.held
    within = np.bincount(held.classes, 10 ** model.within(held.classes, held.counts), len(model.sizes))
    within[language_model.END] = 1
    within[language_model.RARE] += 1 / model.sizes[language_model.RARE]  # all unseen words
    assert 10**model.moves @ within == pytest.approx(np.ones(len(model.sizes)))
