"""Word search, source mixing and hard negatives against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from citelink.llm import lexical_search, mixing
from citelink.llm.hard_negatives import hard_negatives

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs: list[tuple], items: list[tuple], most: int) -> list[tuple]:
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = {i: Counter(terms(text)) for i, text, *_ in docs}
    n_docs, length = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    having, found = Counter(t for c in counts.values() for t in c), []
    for item, text in set(items):
        scores = []
        for i, c in counts.items():
            norm = length and 50 + 50 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, i)] if score > 0 else []
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most])]
    return sorted(found)


def test_search_equals_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_TERMS", 100)  # several lots of items
    own = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Édu", "édu", "A1", "a1"]
    docs = [(i, " ".join(own.choices(words, k=own.choice([1, 5, 40, 300]))), "x", 1) for i in range(400)]
    docs += [(900 + i, text, None, 2) for i, text in enumerate([None, "", "...", "w1-w1", "w1 " * 5000, docs[0][1], docs[0][1]])]
    items = [(i, " ".join(own.choices(words, k=12))) for i in range(20)] + [(50, None), (51, ""), (52, "unknown"), (1, "W1 w2"), (53, "É"), (54, "w3"), (54, "w3")]
    items[1] = (49, "w5")
    table = spark.createDataFrame(docs, "doc_id long, text string, part string, rank int")
    asked = spark.createDataFrame(items, "item_id long, text string")
    for rows, frame in ((docs, table), ([], table.limit(0))):
        found = lexical_search.search(frame.repartition(3), asked, best=7).collect()
        assert sorted(map(tuple, found)) == plain_search(rows, items, 7)


def test_words_are_counted_as_in_python(spark):
    texts = [None, "", "  ", "a", " a\tb\x0b\x0cc \r\n", "é b c", "x" * 100_000 + " y"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.count_words(F.col("text")))
    assert [r[0] for r in frame.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_shares_go_to_others_where_a_source_is_full(spark):
    rows = spark.createDataFrame([("a", 100.0, 3.0, 20.0), ("b", 100.0, 1.0, 200.0), ("c", 100.0, 2.0, 30.0), ("d", 100.0, 1.0, 200.0), ("e", 100.0, 0.0, 9.0)],
                                 "source string, total double, weight double, most double")
    shares = {r.source: r.share for r in mixing.shared_out(rows, "total", "weight", "most", [], "share").collect()}
    assert shares == pytest.approx({"a": 20, "b": 25, "c": 30, "d": 25, "e": 0})


def test_mix_meets_targets_and_prefers(spark):
    own = random.Random(2)
    rows = [(i, f"s{i % 3}" if i % 4 else None, own.choice([0, 3, 50, 60, 900]), own.choice([None, 1.0, 2.0])) for i in range(6000)]
    rows += [(9000, "s1", 40_000, None), (9001, "s2", None, -1.0), (None, "s2", 10, None), (None, "s2", 10, None), (9002, "alone", 70, None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, preference double")
    weights = mixing.repeated_weights(table, (3, 1, 2))
    assert {r.source: r.weight for r in weights.collect()} == {"alone": 3, "s0": 1, "s1": 2, "s2": 3, None: 1}
    mixed = mixing.mix(table, weights, share=1.2).toPandas()
    assert len(mixed) == len(rows) and mixed["copies"].between(0, 2).all()
    again = mixing.mix(table.repartition(5), weights, share=1.2).toPandas()
    order = ["doc_id", "source", "size"]
    assert mixed.sort_values(order)["copies"].tolist() == again.sort_values(order)["copies"].tolist()
    mixed["taken"] = mixed["size"] * mixed["copies"]
    for source, part in mixed.groupby("source", dropna=False):
        assert source == "alone" or abs(part["taken"].sum() - part["target"].iat[0]) <= 30
        assert part["source_size"].iat[0] == part["size"].sum()
    liked = spark.createDataFrame(rows, table.schema).where("source = 's0' and size = 50").toPandas().set_index("doc_id")["preference"].fillna(1)
    copies = mixed.set_index("doc_id")["copies"]
    assert copies[liked.index[liked == 2]].mean() > 1.5 * copies[liked.index[liked == 1]].mean()
    assert mixing.mix(table.limit(0), weights).count() == 0


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    fine = [(i, label, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all()]
    found = []
    for i, label, v in fine:
        if i % 10:
            continue
        scores = sorted((-int(v @ w), j, other) for j, other, w in fine if j != i and len(w) == len(v))
        for positive, j, _ in [s for s in scores if s[2] == label][:5]:
            hard = [(s, k) for s, k, other in scores if other != label and -80 * positive <= -100 * s <= -100 * positive][:5]
            found += [(i, j, rank + 1, k, -positive, -s) for rank, (s, k) in enumerate(hard)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.05, 1.0])  # close groups, where coordinates narrow the search, and none
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    from citelink.llm import hard_negatives as module

    monkeypatch.setattr(module, "LOT", 20)
    random_ = np.random.default_rng(3)
    centres = random_.standard_normal((8, 12))
    rows = [(i, (float(random_.choice([1, 5])) * (centres[i % 8] + spread * random_.standard_normal(12))).tolist(), int(random_.integers(3))) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(30)]  # copies: equal scores
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan] * 12, 1), (2030, rows[1][1], None), (2040, [0.0] * 12, 1), (2050, [1.0, 2.0], 0),
             (2051, [1.0, 2.0], 0), (2052, [1.0, 1.9], 1), (2060, [1e9] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
