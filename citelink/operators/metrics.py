"""Quality metrics of scored pairs, as DataFrames.

A *scored* table has ``label`` (1.0 positive, anything else negative
where noted), a continuous ``score`` and a 0/1 ``prediction``.

The curve metrics start from the *threshold table*: one row per distinct
score with the positives and negatives at that score and the running
counts from the highest score down.  Running sums are exact and
distributed: scores are cut into 1,025 ordered ranges, each range's
totals become offsets through a small (1,025-row, broadcast) table, and
the running sum inside a range is a window partitioned by the range.
No step puts the whole table into one task.

Areas use the previous point of each row, which is the row's running
counts minus its own counts, so no global ``lag`` is needed either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.session import reliable_checkpoint

RANGES = 1024


def _range_of(score: Column) -> Column:
    """A coarse, order-preserving range number for a score (0 to 1024)."""
    return F.least(F.lit(RANGES), F.greatest(F.lit(0), F.floor(score * RANGES))).cast("int")


def threshold_table(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One row per distinct score: positives, negatives, tp, fp, tpr, fpr,
    precision and recall, where tp and fp count rows with score >= it."""
    pos = F.col(label_col) == 1.0
    # Everything below reads the per-score counts several times; they are
    # one row per distinct score, so materialise them and read ``scored``
    # once.
    per_score = reliable_checkpoint(scored.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(pos).alias("positives"),
        F.count_if(~pos | F.col(label_col).isNull()).alias("negatives"),
    ).withColumn("__range", _range_of(F.col("score"))))
    per_range = per_score.groupBy("__range").agg(
        F.sum("positives").alias("__rp"), F.sum("negatives").alias("__rn")
    )
    # Counts of all ranges above this one; the table has at most 1,025 rows.
    above = Window.orderBy(F.col("__range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "__range",
        F.coalesce(F.sum("__rp").over(above), F.lit(0)).alias("__tp0"),
        F.coalesce(F.sum("__rn").over(above), F.lit(0)).alias("__fp0"),
    )
    big_p = per_range.select(F.coalesce(F.sum("__rp"), F.lit(0))).scalar()
    big_n = per_range.select(F.coalesce(F.sum("__rn"), F.lit(0))).scalar()
    within = Window.partitionBy("__range").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        per_score.join(F.broadcast(offsets), "__range")
        .withColumn("P", big_p)
        .withColumn("N", big_n)
        .withColumn("tp", F.col("__tp0") + F.sum("positives").over(within))
        .withColumn("fp", F.col("__fp0") + F.sum("negatives").over(within))
    )
    return out.select(
        "score",
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        _ratio(F.col("tp"), F.col("P"), 0.0).alias("tpr"),
        _ratio(F.col("fp"), F.col("N"), 0.0).alias("fpr"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp"), 1.0).alias("precision"),
        _ratio(F.col("tp"), F.col("P"), 0.0).alias("recall"),
        F.col("P").alias("__P"),
        F.col("N").alias("__N"),
    )


def _ratio(num: Column, den: Column, empty: float) -> Column:
    return F.when(den == 0, F.lit(empty)).otherwise(num.cast("double") / den.cast("double"))


def _with_previous_point(table: DataFrame) -> DataFrame:
    """Adds the (fpr, tpr, precision, recall) of the point before each row."""
    tp0 = F.col("tp") - F.col("positives")
    fp0 = F.col("fp") - F.col("negatives")
    first = (tp0 == 0) & (fp0 == 0)
    return table.select(
        "*",
        _ratio(fp0, F.col("__N"), 0.0).alias("__fpr0"),
        _ratio(tp0, F.col("__P"), 0.0).alias("__tpr0"),
        F.when(first, F.col("precision")).otherwise(_ratio(tp0, tp0 + fp0, 1.0)).alias("__prec0"),
        _ratio(tp0, F.col("__P"), 0.0).alias("__rec0"),
    )


def area_under_roc(table: DataFrame) -> DataFrame:
    """Trapezoid area under (0, 0), the (fpr, tpr) points from the highest
    score down, and (1, 1).  One row, ``roc_auc``."""
    t = _with_previous_point(table)
    seg = (F.col("fpr") - F.col("__fpr0")) * (F.col("tpr") + F.col("__tpr0")) / 2.0
    # The closing segment to (1, 1) starts at the lowest-score point.
    last = (F.col("tp") == F.col("__P")) & (F.col("fp") == F.col("__N"))
    close = F.when(last, (F.lit(1.0) - F.col("fpr")) * (F.col("tpr") + 1.0) / 2.0).otherwise(0.0)
    agg = t.agg(F.sum(seg + close).alias("roc_auc"), F.count(F.lit(1)).alias("__n"))
    return agg.select(F.when(F.col("__n") == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("roc_auc")).alias("roc_auc"))


def area_under_pr(table: DataFrame) -> DataFrame:
    """Trapezoid area under (0, precision of the top score) and the
    (recall, precision) points from the highest score down.  One row."""
    t = _with_previous_point(table)
    seg = (F.col("recall") - F.col("__rec0")) * (F.col("precision") + F.col("__prec0")) / 2.0
    agg = t.agg(F.sum(seg).alias("pr_auc"), F.count(F.lit(1)).alias("__n"))
    return agg.select(F.when(F.col("__n") == 0, F.lit(None).cast("double"))
                      .otherwise(F.col("pr_auc")).alias("pr_auc"))


def f_measure_by_threshold(table: DataFrame) -> DataFrame:
    """F1 at every distinct score used as a threshold."""
    p, r = F.col("precision"), F.col("recall")
    return table.select(
        F.col("score").alias("threshold"), p.alias("precision"), r.alias("recall"),
        F.when(p + r == 0, F.lit(0.0)).otherwise(2.0 * p * r / (p + r)).alias("f1"),
    )


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(scored: DataFrame, label_col: str = "label", pred_col: str = "prediction") -> DataFrame:
    """One row of counts: total, correct, wrong, tp, fp, tn, fn (one pass)."""
    lab, pred = F.col(label_col), F.col(pred_col)
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == pred).alias("correct"),
        F.count_if(lab != pred).alias("wrong"),
        F.count_if((pred == 1.0) & (lab == 1.0)).alias("n_tp"),
        F.count_if((pred == 1.0) & (lab == 0.0)).alias("n_fp"),
        F.count_if((pred == 0.0) & (lab == 0.0)).alias("n_tn"),
        F.count_if((pred == 0.0) & (lab == 1.0)).alias("n_fn"),
    )


def accuracy_summary(scored: DataFrame) -> DataFrame:
    c = confusion_counts(scored)
    return c.select(
        "total", "correct", "wrong",
        _safe_div(F.col("correct"), F.col("total")).alias("ratio_correct"),
        _safe_div(F.col("wrong"), F.col("total")).alias("ratio_wrong"),
    )


def _shares(c: DataFrame) -> list[Column]:
    return [_safe_div(F.col(f"n_{k}"), F.col("total")).alias(k) for k in ("tp", "fp", "tn", "fn")]


def confusion_ratios(scored: DataFrame) -> DataFrame:
    """Each confusion cell as a share of all rows."""
    c = confusion_counts(scored)
    return c.select(*_shares(c))


def _prf(tp: Column, fp: Column, fn: Column) -> list[Column]:
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    f1 = F.when((tp == 0), F.lit(None).cast("double")).otherwise(
        2.0 * precision * recall / (precision + recall))
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def precision_recall_f1(scored: DataFrame) -> DataFrame:
    c = confusion_counts(scored)
    return c.select(*_prf(F.col("n_tp"), F.col("n_fp"), F.col("n_fn")))


def quality_report(scored: DataFrame, score_col: str = "score") -> DataFrame:
    """One row: counts, shares, confusion shares, precision, recall, F1 and
    both curve areas of ``score_col``."""
    c = confusion_counts(scored)
    table = threshold_table(scored, score_col)
    out = c.withColumn("roc_auc", area_under_roc(table).scalar()).withColumn(
        "pr_auc", area_under_pr(table).scalar())
    return out.select(
        "total", "correct", "wrong",
        _safe_div(F.col("correct"), F.col("total")).alias("ratio_correct"),
        _safe_div(F.col("wrong"), F.col("total")).alias("ratio_wrong"),
        *_shares(c),
        *_prf(F.col("n_tp"), F.col("n_fp"), F.col("n_fn")),
        F.when(F.col("total") == 0, None).otherwise(F.col("roc_auc")).alias("roc_auc"),
        F.when(F.col("total") == 0, None).otherwise(F.col("pr_auc")).alias("pr_auc"),
    )


def pair_outcomes(scored: DataFrame) -> DataFrame:
    """Label each row tp, fp, tn or fn; rows with a null label or prediction drop."""
    lab, pred = F.col("label"), F.col("prediction")
    outcome = (
        F.when((pred == 1.0) & (lab == 1.0), "tp")
        .when((pred == 1.0) & (lab == 0.0), "fp")
        .when((pred == 0.0) & (lab == 0.0), "tn")
        .when((pred == 0.0) & (lab == 1.0), "fn")
    )
    return scored.where(lab.isNotNull() & pred.isNotNull()).select(
        "src_id", "dst_id", "label", "prediction", "score",
        outcome.alias("outcome"), outcome.isin("tp", "tn").alias("correct"),
    )


def prediction_match_flags(scored: DataFrame) -> DataFrame:
    """Prediction rounded half up and cast to float, label, and 1 on a match."""
    pred = F.round(F.col("prediction")).cast("float")
    return scored.select(
        pred.alias("prediction"), "label",
        F.when(pred == F.col("label"), F.lit(1)).otherwise(F.lit(0)).alias("equal"),
    )


def distribution_by_label(scored: DataFrame, value: str, ranges: int = 10_000) -> DataFrame:
    """Count, mean, extremes and exact quartiles of ``value`` (0 to 1) for each label.

    A quartile is the least value that enough rows don't exceed.  Equal
    values are counted first; running counts are taken within each of
    ``ranges`` short ranges and start from the count of all ranges below, so no
    task holds all values of a label.
    """
    counts = reliable_checkpoint(scored.groupBy("label", F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))).withColumn(
        "range", F.floor(F.col("v") * ranges))
    label = Window.partitionBy("label")
    below = counts.groupBy("label", "range").agg(F.sum("n").alias("n")).select(
        "label", "range", F.sum("n").over(label).alias("pairs"),
        (F.sum("n").over(label.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("below"))
    within = Window.partitionBy("label", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("up_to", F.sum("n").over(within)).join(below, ["label", "range"])
    quartile = lambda q: F.min(F.when(F.col("below") + F.col("up_to") >= q * F.col("pairs"), F.col("v")))
    return running.groupBy("label").agg(
        F.sum("n").alias("pairs"), (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias(f"mean_{value}"), F.min("v").alias(f"min_{value}"),
        quartile(0.25).alias(f"q25_{value}"), quartile(0.5).alias(f"median_{value}"), quartile(0.75).alias(f"q75_{value}"),
        F.max("v").alias(f"max_{value}"))
