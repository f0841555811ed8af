"""The link-prediction jobs as a whole: their laws on the smallest tables."""

from __future__ import annotations

from collections import Counter

import pytest
from citelink.plans import features, training
from citelink.sources import tables


def assert_scored(rows):
    """Equal cosines have equal scores, and the prediction follows from the score."""
    assert rows and all(0 <= r.score <= 1 and r.prediction == float(r.score > 0.5) for r in rows)
    by_cosine = {}
    assert all(by_cosine.setdefault(r.cosine, r.score) == r.score for r in rows)


def test_stratified_sample_keeps_negatives(spark, sf001):
    every = Counter(r.label for r in features.filled_enriched_pairs_of(tables.pair_labels(spark, sf001), tables.papers(spark, sf001)).select("label").collect())
    sample = Counter(r.label for r in training.stratified_label_sample(spark, sf001).select("label").collect())
    assert sample[0.0] == every[0.0] and 0.78 < sample[1.0] / every[1.0] < 0.89


def test_pair_texts_are_distinct(spark, sf001):
    rows = training.distinct_pair_texts(spark, sf001)
    assert 0 < rows.count() == rows.distinct().count()
