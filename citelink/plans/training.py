"""Training-set jobs: thinning, sampling, folds, hold-out and first-stage texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.functions import text as T
from citelink.operators import pairs as P
from citelink.operators import sampling as S
from citelink.plans import features
from citelink.sources import tables

POSITIVE_SHARE = 0.836
THINNING = {1.0: POSITIVE_SHARE, 0.0: 1.0}


def thinned_of(cosine: DataFrame) -> DataFrame:
    """Keep every negative and a pair-keyed 0.836 of the positives."""
    return S.downsample_by_key(cosine, THINNING)


def training_rows_of(cosine: DataFrame) -> DataFrame:
    """Thinned rows without whole-row repeats of (src_id, dst_id, label, cosine)."""
    return thinned_of(cosine).select("src_id", "dst_id", "label", "cosine").distinct()


def _cosine(spark, folder):
    return features.labeled_cosine_of(tables.pair_labels(spark, folder), tables.papers(spark, folder))


def positive_downsample_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs with cosine, positives thinned by a pair-keyed decision."""
    return thinned_of(_cosine(spark, folder))


def stratified_label_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row Bernoulli sample of enriched pairs: 0.836 of positives, all negatives, seed 36."""
    enriched = features.filled_enriched_pairs_of(tables.pair_labels(spark, folder),
                                                 tables.papers(spark, folder))
    return S.stratified_sample(enriched, THINNING, seed=36)


def label_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label before and after the positives are thinned."""
    cos = _cosine(spark, folder)
    before = P.class_counts(cos).withColumn("stage", F.lit("before"))
    after = P.class_counts(thinned_of(cos)).withColumn("stage", F.lit("after"))
    return before.unionByName(after).select("stage", "label", "rows")


def pair_fold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with a cross-validation fold keyed by the pair."""
    return S.assign_folds(training_rows_of(_cosine(spark, folder)))


def heldout_pair_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows split into train and test by pair, a fifth to test."""
    return S.holdout_split(training_rows_of(_cosine(spark, folder)))


def distinct_pair_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct label, ids and comma-joined reference texts of both ends."""
    return distinct_pair_texts_of(tables.pair_labels(spark, folder), tables.papers(spark, folder))


def reference_texts_of(papers: DataFrame) -> DataFrame:
    """``paper_id, text``: the distinct comma-joined reference texts of every paper."""
    text = T.reference_text(F.col("paper_id"), F.col("pub_year"), F.col("title"), F.col("authors"))
    return papers.select("paper_id", text.alias("text")).distinct()


def distinct_pair_texts_of(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    return P.distinct_enriched_pairs(pairs, reference_texts_of(papers), ["text"]).select(
        "label", "src_id", "dst_id", "src_text", "dst_text")
