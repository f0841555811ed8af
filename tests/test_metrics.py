"""Metric operators against hand-made scored tables and MLlib."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from citelink.operators import metrics as M


def scored(spark, tp, fp, tn, fn):
    rows = ([(1.0, 1.0)] * tp + [(0.0, 1.0)] * fp + [(0.0, 0.0)] * tn + [(1.0, 0.0)] * fn)
    return spark.createDataFrame([(i, i, lab, pred, pred) for i, (lab, pred) in enumerate(rows)],
                                 "src_id BIGINT, dst_id BIGINT, label DOUBLE, prediction DOUBLE, score DOUBLE")


CASES = [
    ((4, 1, 2, 3), 0.6, 0.8, 0.571429, 0.666667, 0.619048, 0.778571),
    ((3, 0, 0, 2), 0.6, 1.0, 0.6, 0.75, 1.0, 1.0),
    ((0, 0, 0, 5), 0.0, None, 0.0, None, 1.0, 1.0),
    ((0, 2, 3, 0), 0.6, 0.0, None, None, 0.0, 0.0),
]


def r6(x):
    return None if x is None else round(x, 6)


@pytest.mark.parametrize("counts,acc,prec,rec,f1,roc,pr", CASES)
def test_fixed_confusions(spark, counts, acc, prec, rec, f1, roc, pr):
    df = scored(spark, *counts)
    q = M.quality_report(df).first()
    assert r6(q.ratio_correct) == acc
    assert (r6(q.precision), r6(q.recall), r6(q.f1)) == (prec, rec, f1)
    assert (r6(q.roc_auc), r6(q.pr_auc)) == (roc, pr)
    shares = M.confusion_ratios(df).first()
    assert sum(shares) == pytest.approx(1.0)


def test_f_measure_by_threshold(spark):
    table = M.threshold_table(scored(spark, 4, 1, 2, 3))
    got = {r.threshold: round(r.f1, 6) for r in M.f_measure_by_threshold(table).collect()}
    assert got == {1.0: 0.666667, 0.0: 0.823529}


def test_areas_match_mllib_on_continuous_scores(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, i, float(rnd.random() < 0.4), 0.0, round(rnd.random(), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "src_id BIGINT, dst_id BIGINT, label DOUBLE, prediction DOUBLE, score DOUBLE")
    table = M.threshold_table(df)
    roc = M.area_under_roc(table).first()[0]
    pr = M.area_under_pr(table).first()[0]
    for metric, ours in (("areaUnderROC", roc), ("areaUnderPR", pr)):
        ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName=metric, numBins=0)
        assert ours == pytest.approx(ev.evaluate(df), abs=1e-9)


def test_threshold_table_running_counts(spark):
    rows = [(1, 1, 1.0, 0.0, 0.9), (2, 2, 0.0, 0.0, 0.9), (3, 3, 1.0, 0.0, 0.5), (4, 4, 0.0, 0.0, 0.1)]
    df = spark.createDataFrame(rows, "src_id BIGINT, dst_id BIGINT, label DOUBLE, prediction DOUBLE, score DOUBLE")
    got = sorted((r.score, r.positives, r.negatives, r.tp, r.fp) for r in M.threshold_table(df).collect())
    assert got == [(0.1, 0, 1, 2, 2), (0.5, 1, 0, 2, 1), (0.9, 1, 1, 1, 1)]


def test_match_flags(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0.6, 0.6), (2, 2, None, 1.0, 1.0), (3, 3, 0.0, 0.4, 0.4)],
                               "src_id BIGINT, dst_id BIGINT, label DOUBLE, prediction DOUBLE, score DOUBLE")
    got = [(r.prediction, r.equal) for r in M.prediction_match_flags(df).collect()]
    assert got == [(1.0, 1), (1.0, 0), (0.0, 1)]
