"""TF-IDF weights and the pair cosine on small cases worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from citelink.operators import tfidf
from citelink.operators.numbering import numbered
from citelink.plans import features

PAPERS = "paper_id BIGINT, pub_year INT, title STRING, authors STRING, journal STRING, abstract STRING"


def test_idf_formula(spark):
    docs = spark.createDataFrame(
        [(1, 1, ["a", "a", "b"]), (2, 2, ["a", "c"]), (3, 3, ["a"])],
        "paper_id BIGINT, record BIGINT, terms ARRAY<STRING>")
    idf = {r["term"]: r["idf"] for r in tfidf.term_idf(docs).collect()}
    assert idf["a"] == pytest.approx(0.0)
    assert idf["b"] == pytest.approx(math.log(2)) and idf["c"] == pytest.approx(math.log(2))


def _papers(spark):
    return spark.createDataFrame([
        (1, 2000, "The Quantum Field", "Ada", None, None),
        (2, 2000, "Quantum Gravity", "Ada, Bo", None, None),
        (3, 2001, "Gravity of Strings", None, None, None),
        (4, None, None, None, None, None),
    ], PAPERS)


def brute_cosine(papers_rows, a, b):
    """Plain-Python cosine over distinct records, for checking."""
    import re
    from collections import Counter

    from citelink.functions.stopwords import ENGLISH_STOP_WORDS

    docs = sorted(set(papers_rows), key=str)
    def terms(r):
        text = " ".join(str(x) for x in (r[1], r[2], r[3]) if x is not None).lower()
        return [t for t in re.split(r"[^\w]+|_", text) if t and t not in ENGLISH_STOP_WORDS]
    tfs = {r: Counter(terms(r)) for r in docs}
    m = len(docs)
    df = Counter(t for c in tfs.values() for t in c)
    w = {r: {t: n * math.log((m + 1) / (df[t] + 1)) for t, n in c.items()} for r, c in tfs.items()}
    ra = [r for r in docs if r[0] == a][0]
    rb = [r for r in docs if r[0] == b][0]
    dot = sum(v * w[rb].get(t, 0.0) for t, v in w[ra].items())
    na = math.sqrt(sum(v * v for v in w[ra].values()))
    nb = math.sqrt(sum(v * v for v in w[rb].values()))
    return 0.0 if na == 0 or nb == 0 else dot / (na * nb)


def test_small_pair_cosines(spark):
    papers = _papers(spark)
    pairs = spark.createDataFrame(
        [(1, 2, 1.0), (1, 2, 1.0), (2, 3, None), (1, 3, 0.0), (3, 4, 1.0), (4, 1, float("nan")), (1, 9, 1.0)],
        "src_id BIGINT, dst_id BIGINT, label DOUBLE")
    got = sorted((r.src_id, r.dst_id, r.label, round(r.cosine, 6))
                 for r in features.labeled_cosine_of(pairs, papers).collect())
    rows = [tuple(r) for r in papers.collect()]
    want = sorted([
        (1, 2, 1.0, round(brute_cosine(rows, 1, 2), 6)), (1, 2, 1.0, round(brute_cosine(rows, 1, 2), 6)),
        (2, 3, 0.0, round(brute_cosine(rows, 2, 3), 6)), (1, 3, 0.0, 0.0), (3, 4, 1.0, 0.0), (4, 1, 0.0, 0.0),
    ])
    assert got == want
    by_pair = {(r[0], r[1]): r[3] for r in got}
    assert by_pair[(1, 2)] == 0.447836 and by_pair[(2, 3)] == 0.13651


def test_cosine_symmetric_and_bounded(spark, sf001):
    from citelink.sources import tables
    papers = tables.papers(spark, sf001)
    pairs = tables.pair_labels(spark, sf001).where(F.col("dst_id").isNotNull())
    fwd = features.labeled_cosine_of(pairs, papers)
    rev = features.labeled_cosine_of(
        pairs.select(F.col("dst_id").alias("src_id"), F.col("src_id").alias("dst_id"), "label"), papers)
    a = sorted(round(r.cosine, 9) for r in fwd.collect())
    b = sorted(round(r.cosine, 9) for r in rev.collect())
    assert a == b
    assert all(0.0 <= x <= 1.0 for x in a)


def test_repeated_records_count_once_but_multiply_rows(spark):
    papers = spark.createDataFrame([
        (1, 2000, "alpha beta", None, None, None), (1, 2000, "alpha beta", None, None, None),
        (2, 2000, "beta gamma", None, "J", None), (2, 2000, "beta gamma", None, "K", None),
        (3, 2001, "delta", None, None, None),
    ], PAPERS)
    pairs = spark.createDataFrame([(1, 2, 1.0)], "src_id BIGINT, dst_id BIGINT, label DOUBLE")
    out = features.labeled_cosine_of(pairs, papers).collect()
    # paper 1 has 2 identical rows, paper 2 has 2 versions: 4 enriched rows.
    assert len(out) == 4
    assert len({round(r.cosine, 12) for r in out}) == 1


def test_pairs_carry_term_numbers_only(spark, capsys):
    papers = spark.createDataFrame([
        (1, 2000, "delta delta alpha beta", None, None, None), (2, 2000, "beta delta delta delta", "Ada", None, None),
        (3, 2001, "gamma", None, None, None)], PAPERS)
    pairs = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "src_id BIGINT, dst_id BIGINT, label DOUBLE")
    out = features.labeled_cosine_of(pairs, papers)
    want = brute_cosine([tuple(r) for r in papers.collect()], 1, 2)
    assert [r.cosine for r in out.collect()] == [pytest.approx(want)] * 2
    out.explain()
    plan = capsys.readouterr().out
    assert "src_terms" in plan and "map<string" not in plan and "vec#" not in plan.split("dst_terms")[0]


def test_numbers_follow_the_order(spark):
    rows = spark.createDataFrame([(t,) for t in "hbdacgfe"], "term STRING").repartition(5)
    assert sorted(map(tuple, numbered(rows, "term").collect())) == [(t, i) for i, t in enumerate("abcdefgh")]
