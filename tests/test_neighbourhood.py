"""Shared neighbours of paper pairs against set operations, and scores by trees that haven't seen a pair. All rows are made up for the tests."""

from __future__ import annotations

import random
from citelink.operators import neighbourhood
from citelink.operators.neighbourhood import COUNTS, shared_neighbours


def plain(a, b, edges):
    edges = edges - {(a, b)}
    cited = lambda p: {y for x, y in edges if x == p}
    citing = lambda p: {x for x, y in edges if y == p}
    return len(cited(a)), len(citing(b)), len(cited(a) & cited(b)), len(citing(a) & citing(b)), len(cited(a) & citing(b))


def test_counts_equal_set_operations(spark):
    own = random.Random(1)
    edges = {(own.randrange(25), own.choice([1, 1, 2, own.randrange(25)])) for _ in range(220)} | {(3, 3), (1, 1)}
    pairs = [(own.randrange(27), own.choice([1, own.randrange(27)])) for _ in range(150)] + [(3, 3), (1, 1), (1, 2), (2, 1), (None, 1), (1, None)]
    found = shared_neighbours(spark.createDataFrame(pairs + pairs[:9], "src_id long, dst_id long"), spark.createDataFrame(list(edges), "src_id long, dst_id long"))
    assert found.columns == ["src_id", "dst_id", *COUNTS]
    assert sorted(map(tuple, found.collect())) == sorted((a, b, *plain(a, b, edges)) for a, b in set(pairs) if None not in (a, b))


def test_only_pairs_with_long_lists_ask_for_single_edges(spark, monkeypatch):
    own = random.Random(2)
    edges = {(own.randrange(30), own.randrange(30)) for _ in range(150)} | {(i, 1) for i in range(30)}
    pairs = {(own.randrange(32), own.choice([1, own.randrange(32)])) for _ in range(100)}
    asked, checkpoint = [], neighbourhood.reliable_checkpoint

    def watched(table):
        table = checkpoint(table)
        if "kind" in table.columns:
            asked.append(table.count())
        return table

    monkeypatch.setattr(neighbourhood, "reliable_checkpoint", watched)
    tables = spark.createDataFrame(list(pairs), "src_id long, dst_id long"), spark.createDataFrame(list(edges), "src_id long, dst_id long")
    for longest in (0, 12, 1000):
        found = shared_neighbours(*tables, longest=longest).collect()
        assert sorted(map(tuple, found)) == sorted((a, b, *plain(a, b, edges)) for a, b in pairs)
    assert asked[0] > asked[1] > asked[2] == 0
