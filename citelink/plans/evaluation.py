"""Evaluation jobs over rule-scored labelled pairs.

The *rule-scored* table is deterministic, so every metric job has a
fixed answer: each labelled pair's text cosine rounded half up to six
decimals is its score, and the prediction is 1.0 when the score exceeds
0.01.  It exercises the same metric operators the link model's reports
use, without depending on a trained tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import metrics as M
from citelink.plans import features
from citelink.sources import tables

RULE_THRESHOLD = 0.01


def rule_scored_of(cosine: DataFrame, threshold: float = RULE_THRESHOLD) -> DataFrame:
    score = F.round(F.col("cosine"), 6)
    return cosine.select(
        "src_id", "dst_id", "label", "cosine", score.alias("score"),
        F.when(score > threshold, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def pair_cosine_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of the text cosine of linked and unlinked pairs, to check that it tells them apart."""
    return M.distribution_by_label(features.labeled_pair_cosine(spark, folder), "cosine")


def rule_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs scored by a fixed rule on their text cosine."""
    cos = features.labeled_cosine_of(tables.pair_labels(spark, folder), tables.papers(spark, folder))
    return rule_scored_of(cos)


def _threshold_table(spark, folder):
    return M.threshold_table(rule_scored_pairs(spark, folder))


def score_threshold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct rule score: counts at it and running counts from the top."""
    return _threshold_table(spark, folder).drop("__P", "__N")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the rule scores."""
    return M.area_under_roc(_threshold_table(spark, folder))


def pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the precision-recall curve of the rule scores."""
    return M.area_under_pr(_threshold_table(spark, folder))


def f_measure_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """F1 of the rule scores at every distinct score as a threshold."""
    return M.f_measure_by_threshold(_threshold_table(spark, folder))


def accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.accuracy_summary(rule_scored_pairs(spark, folder))


def confusion_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_ratios(rule_scored_pairs(spark, folder))


def precision_recall_f1(spark: SparkSession, folder: str) -> DataFrame:
    return M.precision_recall_f1(rule_scored_pairs(spark, folder))


def pair_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-scored pairs sorted into true and false positives and negatives."""
    return M.pair_outcomes(rule_scored_pairs(spark, folder))


def prediction_match_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule prediction rounded and cast to float beside its label, with a match flag."""
    return M.prediction_match_flags(rule_scored_pairs(spark, folder))


def prediction_auc_reference_form(spark: SparkSession, folder: str) -> DataFrame:
    """Both curve areas taken from the 0/1 predictions instead of the score."""
    table = M.threshold_table(rule_scored_pairs(spark, folder), score_col="prediction")
    roc = M.area_under_roc(table)
    return roc.withColumn("pr_auc", M.area_under_pr(table).scalar())
