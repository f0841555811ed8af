"""Enriched pairs without repeats. All rows are made up for the tests."""

from citelink.operators import pairs as P


def test_repeats_go_before_the_joins(spark):
    papers = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "b", "x"), (2, None, "y"), (None, "c", "z")],
                                   "paper_id long, title string, authors string")
    pairs = spark.createDataFrame([(1, 2, 1.0), (1, 2, 1.0), (1, 2, None), (1, 2, float("nan")), (2, 1, 0.0), (2, 3, 1.0), (None, 1, 1.0)],
                                  "src_id long, dst_id long, label double")
    cols = ["title", "authors"]
    found = P.distinct_enriched_pairs(pairs, papers, cols)
    want = P.fill_missing_labels(P.enrich_pairs(pairs, papers, cols)).distinct()
    rows = lambda df: sorted(map(repr, df.select(sorted(df.columns)).collect()))
    assert rows(found) == rows(want) and found.count() == 6
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[:plan.index("Join")]
