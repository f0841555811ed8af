"""Author standing, distinct counts over spans and foreseen citations against plain versions on small tables."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pandas as pd
import pytest
from citelink.plans import graph
from citelink.sources import tables


def test_author_standing_equals_a_plain_count(spark, odd):
    papers, cites = tables.papers(spark, odd).toPandas(), tables.citations(spark, odd).toPandas()
    citers = defaultdict(set)
    for a, b in zip(cites.src_id, cites.dst_id):
        if not pd.isna(b) and a != b:
            citers[int(b)].add(a)
    wrote = defaultdict(set)
    for paper, authors in zip(papers.paper_id, papers.authors):
        for name in re.split(r",|(?<![^\s,])and(?![^\s,])", (authors or "").lower()):
            if name.strip():
                wrote[" ".join(name.split())].add(paper)
    want = []
    for name, ids in wrote.items():
        counts = sorted((len(citers[i]) for i in ids), reverse=True)
        want.append((name, len(ids), sum(counts), sum(n > i for i, n in enumerate(counts))))
    assert sorted(map(tuple, graph.author_h_index(spark, odd).collect())) == sorted(want)


def test_spans_are_within_the_stated_error(spark, sf01):
    cites = tables.citations(spark, sf01).toPandas()
    days = defaultdict(set)
    for paper, day in zip(cites.src_id, cites.harvested_at.dt.date):
        days[day].add(paper)
    found = {(r.first_day, r.last_day): r.citing_papers for r in graph.citing_papers_by_span(spark, sf01).collect()}
    assert len(found) == len(days) * (len(days) + 1) // 2
    order = sorted(days)
    for first in range(0, len(order), 37):
        seen = set()
        for last in range(first, len(order)):
            seen |= days[order[last]]
            assert found[order[first], order[last]] == pytest.approx(len(seen), rel=0.05)
