"""The sharded language model on small tables. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from citelink.llm import quality

TEXTS = {i: " ".join(("red", "green", "blue", "grey")[(i * k + k * k) % 4] for k in range(i % 9 + 3)) for i in range(40)} | {90: None, 91: ""}


def test_costs_do_not_depend_on_shards(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "en") for i, t in TEXTS.items()], "doc_id long, text string, lang string")
    words, total = quality._vocabulary(docs)
    ids = quality._numbered(docs, words)
    model = quality.train(ids, docs.select("doc_id"), len(words) + quality.FIRST)
    known = dict(quality.costs(ids, model, 1).collect())
    monkeypatch.setattr(quality, "FREQUENT_SHARE", 2.0)  # all n-grams are looked up in shards
    asked = dict(quality.costs(ids, model, 5).collect())
    assert total == sum(len((t or "").split()) for t in TEXTS.values()) and len(known) == len(TEXTS)
    assert asked == pytest.approx(known, abs=1e-5)


def test_words_that_few_texts_hold_are_in_the_vocabulary(spark):
    # Each of the 24,389 made-up words makes up less than a ten-thousandth of the text.
    letters = "abcdefghijklmnopqrstuvwxyzäöü"
    own = [a + b + c for a in letters for b in letters for c in letters]
    docs = spark.createDataFrame([(i, " ".join(own[i::10]), "en") for i in range(10)], "doc_id long, text string, lang string")
    assert set(quality._vocabulary(docs)[0]) == set(own)


def test_no_trusted_documents_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.kept for r in quality.judged(docs, labels).collect()} == {1: True, 2: False}
    assert quality.judged(docs.limit(0), labels).collect() == []


def test_small_language_without_trusted_documents(spark):
    own = random.Random(1)
    text = lambda kind, n_words, n: " ".join(f"{kind}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in (own.randrange(n_words) for _ in range(n)))
    rows = [(i, text("en", 200, 150), "en") for i in range(400)] + [(1000 + i, text("small", 150, 30), "xx") for i in range(10)]
    docs = spark.createDataFrame([*rows, (2000, "1$ 2$ 3$ " * 60, "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.judged(docs, labels).collect()}
    assert all(kept[1000 + i] for i in range(10)) and not kept[2000]


def test_few_insults_in_good_prose_decide(spark):
    own = random.Random(2)
    prose = lambda: " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in (own.randrange(200) for _ in range(150)))
    rows = [(i, prose(), "en") for i in range(500)] + [(1000 + i, f"{prose()} {('blockhead', 'nitwit')[i % 2]} {prose()}", "en") for i in range(60)]
    labels = spark.createDataFrame([(i, 1, 0) for i in range(400)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not any(kept[1000 + i] for i in range(60)) and sum(kept[i] for i in range(400, 500)) > 95


def plain_costs(texts: list[list[int]], n_words: int) -> list[float]:
    """Interpolated modified Kneser-Ney costs of texts under the model of the same texts, straight from its definition."""
    framed = [[quality.START, quality.START, *t, quality.END] for t in texts]
    three = Counter(tuple(t[i:i + 3]) for t in framed for i in range(len(t) - 2))
    two = Counter(g[1:] for g in three)
    one = Counter(g[1] for g in two)

    def discounts(counts):
        n = [sum(c == i for c in counts.values()) for i in range(5)]
        if not (n[1] and n[2] and n[3]):
            return [0.5, 0.75, 0.9]
        y = n[1] / (n[1] + 2 * n[2])
        return [min(max(i + 1 - (i + 2) * y * n[i + 2] / n[i + 1], 0.1), i + 0.9) for i in range(3)]

    def mixed(counts, gram, lower):
        followers = {g: c for g, c in counts.items() if g[:-1] == gram[:-1]}
        if not followers:
            return lower
        taken, total = discounts(counts), sum(followers.values())
        own = max(counts.get(gram, 0) - taken[min(counts.get(gram, 0), 3) - 1], 0) if gram in counts else 0
        return (own + sum(taken[min(c, 3) - 1] for c in followers.values()) * lower) / total

    words = sum(one.values()) + 0.5 * n_words
    p = lambda g: mixed(three, g, mixed(two, g[1:], (one[g[2]] + 0.5) / words))
    return [-sum(math.log(p(tuple(t[i:i + 3]))) for i in range(len(t) - 2)) for t in framed]


def test_costs_are_those_of_a_plain_kneser_ney_model(spark):
    own = random.Random(3)
    texts = [" ".join(own.choice("abcdefgh") + own.choice("xy") for _ in range(own.randrange(1, 25))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    words, _ = quality._vocabulary(docs)
    ids = quality._numbered(docs, words)
    model = quality.train(ids, docs.select("doc_id"), len(words) + quality.FIRST)
    found = dict(ids.select("row", "doc_id").join(quality.costs(ids, model, 3), "row").select("doc_id", "cost").collect())
    want = plain_costs([quality.numbers(t, words).tolist() for t in texts], len(words) + quality.FIRST)
    assert found == pytest.approx(dict(enumerate(want)), rel=1e-5)
