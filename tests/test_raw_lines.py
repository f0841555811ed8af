"""Raw-line readers and quarantine reasons on lines the test builds.

All lines below are made up for the test, including the broken ones.
"""

import csv
import io

from citelink.sources import raw_lines as R

LINES = [
    (1, "pair", "9510123 0009502114 1"),
    (2, "pair", "9510123.0 9502114 0"),
    (3, "pair", "x51234 9502114 1"),
    (4, "pair", "1  2 1"),
    (5, "pair", "1 2 ?"),
    (6, "pair", "1 2"),
    (7, "pair", "1 2 1.0 extra"),
    (8, "pair", ""),
    (9, "edge", "# a comment"),
    (10, "edge", "0003\t4"),
    (11, "edge", "5"),
    (12, "edge", "6\tx"),
    (13, "edge", "7\t8\t9"),
    (14, "edge", "1.0\t2"),
    (15, "edge", ""),
    (16, "edge", "3\t4  "),
    (17, "node", '1,1997,"a, b","x ""q"" y",J.,"line1\nline2"'),
    (18, "node", "2,n/a,t\\itle,,,"),
    (19, "node", "3,1997.0,t,a,j,b"),
    (20, "node", "4,1997,a,b,c,d,e"),
    (21, "node", "5,,t,a,j,b"),
    (22, "node", "x6,1999,t,a,j,b"),
]


def raw(spark):
    return spark.createDataFrame(LINES, "line_id BIGINT, kind STRING, line STRING")


def test_pairs(spark):
    got = {r.line_id: (r.src_id, r.dst_id, r.label) for r in R.parse_pairs(raw(spark)).collect()}
    assert got == {
        1: (9510123, 9502114, 1.0), 2: (None, 9502114, 0.0), 3: (None, 9502114, 1.0),
        4: (1, None, 2.0), 5: (1, 2, None), 6: (1, 2, None), 7: (1, 2, 1.0), 8: (None, None, None),
    }


def test_edges(spark):
    got = {r.line_id: (r.src_id, r.dst_id) for r in R.parse_edges(raw(spark)).collect()}
    assert got == {10: (3, 4), 11: (5, None), 12: (6, None), 13: (7, 8), 14: (None, 2), 16: (3, None)}


def python_csv_fields(line):
    """Reference parse of one node record with Python's csv module."""
    return next(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True))


def test_nodes_match_python_csv(spark):
    got = {r.line_id: r for r in R.parse_nodes(raw(spark)).collect()}
    for line_id, kind, line in LINES:
        if kind != "node":
            continue
        fields = (python_csv_fields(line) + [""] * 6)[:6]
        row = got[line_id]
        assert row.paper_id == (int(fields[0]) if fields[0].isdigit() else None)
        assert row.pub_year == (int(fields[1]) if fields[1].isdigit() else None)
        for name, value in zip(["title", "authors", "journal", "abstract"], fields[2:]):
            assert getattr(row, name) == (value if value != "" else None)


def test_malformed_reasons(spark):
    got = {r.line_id: r.reason for r in R.malformed_lines(raw(spark)).collect()}
    assert got == {
        2: "bad_id", 3: "bad_id", 4: "field_count", 5: "bad_label", 6: "field_count", 7: "field_count",
        8: "empty", 11: "field_count", 12: "bad_id", 13: "field_count", 14: "bad_id", 15: "empty",
        16: "bad_id", 18: "bad_year", 19: "bad_year", 20: "field_count", 22: "bad_id",
    }


def test_ingest_counts(spark, tmp_path):
    from citelink.plans.ingest import ingest
    counts = {r.kind: tuple(r)[1:] for r in ingest(raw(spark), str(tmp_path / "out")).collect()}
    assert counts["pair"] == (8, 0, 8, 7, 1)
    assert counts["edge"] == (8, 1, 6, 6, 1)
    assert counts["node"] == (6, 0, 6, 4, 2)
    typed = spark.read.parquet(str(tmp_path / "out" / "papers"))
    assert sorted(r.line_id for r in typed.collect()) == [17, 21]


def test_line_breaks_after_a_number_make_it_unreadable(spark):
    rows = [(1, "pair", "1 2 1\r"), (2, "edge", "12\t34\r"), (3, "node", '5,"1997\n",t,a,j,b'), (4, "node", '5,"",t,a,j,b'), (5, "edge", "12\t34")]
    df = spark.createDataFrame(rows, "line_id BIGINT, kind STRING, line STRING")
    assert [tuple(r)[1:] for r in R.parse_pairs(df).collect()] == [(1, 2, None)]
    assert {r.line_id: (r.src_id, r.dst_id) for r in R.parse_edges(df).collect()} == {2: (12, None), 5: (12, 34)}
    assert {r.line_id: r.pub_year for r in R.parse_nodes(df).collect()} == {3: None, 4: None}
    assert {r.line_id: r.reason for r in R.malformed_lines(df).collect()} == {1: "bad_label", 2: "bad_id", 3: "bad_year"}


def test_titles_of_any_white_space_are_missing(spark):
    from citelink.operators.quality import paper_problems

    papers = spark.createDataFrame([(1, 2000, "  ", "a", None, None), (2, 2000, "x", "\t\u0085", None, None), (3, 2000, "x", "y", None, None)],
                                   "paper_id BIGINT, pub_year INT, title STRING, authors STRING, journal STRING, abstract STRING")
    assert sorted((r.paper_id, r.problem) for r in paper_problems(papers).collect()) == [(1, "no_title"), (2, "no_authors")]
