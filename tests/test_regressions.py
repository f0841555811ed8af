"""Cases of odd but valid input; all rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from citelink.operators import tfidf
from citelink.sources import raw_lines
from citelink.streaming import citations

RAW = "line_id long, kind string, line string"


def test_long_quoted_fields_parse(spark):
    words, quotes = "word, " * 20_000, '""x' * 40_000
    raw = spark.createDataFrame([
        (1, "node", f'7,1999,T,A,J,"{words}"'), (2, "node", f'8,1999,T,A,J,"{quotes}"'), (3, "node", f'9,1999,"{words}",A,J')], RAW)
    reasons = {r.line_id: r.reason for r in raw.select("line_id", raw_lines.malformed_reason().alias("reason")).collect()}
    assert reasons == {1: None, 2: None, 3: "field_count"}
    sizes = {r.paper_id: r.n for r in raw_lines.parse_nodes(raw).select("paper_id", F.length("abstract").alias("n")).collect()}
    assert sizes[7] == len(words) and sizes[8] == 80_000


def test_quoted_empty_fields_are_not_null(spark):
    raw = spark.createDataFrame([(1, "node", '7,1999,"",,J,""')], RAW)
    row = raw_lines.parse_nodes(raw).first()
    assert (row.title, row.authors, row.journal, row.abstract) == ("", None, "J", "")


def test_versions_that_differ_only_in_where_a_null_is(spark):
    papers = spark.createDataFrame(
        [(1, None, "quark", None, None, None), (1, None, None, "quark", None, None)],
        "paper_id long, pub_year int, title string, authors string, journal string, abstract string")
    documents = tfidf.paper_documents(papers)
    assert [r.tf for r in tfidf.term_frequencies(documents).collect()] == [1, 1]
    assert tfidf.term_idf(documents).first().df == 2


def _citations(spark, folder, days):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, 2, start + dt.timedelta(days=d)) for d in days]
    spark.createDataFrame(rows, "src_id long, dst_id long, harvested_at timestamp").coalesce(1).write.parquet(folder)


def test_rows_behind_the_watermark_are_late(spark, tmp_path):
    days = [0, 5, 4.5, 3, 6, 20, 18, 19.5, 21]
    _citations(spark, str(tmp_path / "in"), days)
    for chunk in (2, 10_000):
        found = citations.late_arrivals(spark, str(tmp_path / "in"), str(tmp_path / f"out{chunk}"), chunk_rows=chunk)
        late = sorted((r.harvested_at - dt.datetime(2024, 1, 1)).total_seconds() / 86400 for r in found.where("late").collect())
        assert late == [3, 18] and found.count() == len(days)


def test_exact_copies_of_a_paper_give_one_streamed_row(spark, tmp_path):
    _citations(spark, str(tmp_path / "in"), [0])
    papers = [(1, 1999, "dark matter", "A", None, None)] * 2 + [(2, 1999, "dark energy", "B", None, None), (2, 1999, "energy", "B", None, None)]
    papers = spark.createDataFrame(papers, "paper_id long, pub_year int, title string, authors string, journal string, abstract string")
    vectors = tfidf.weight_vectors(tfidf.paper_documents(papers))
    assert citations.pair_cosine_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), vectors).count() == 2
