"""Skew-safe joins equal plain joins; pair-keyed decisions survive repartitioning."""

from collections import Counter

from pyspark.sql import functions as F

from citelink.operators import joins as J
from citelink.operators import sampling as S


def test_skew_join_equals_plain_join(spark):
    # One hot key holds most rows; nulls and unknown keys included.
    big = spark.createDataFrame(
        [(7, i % 5) for i in range(3000)] + [(k, 0) for k in range(50)] + [(None, 1), (999, 2)] * 3,
        "k BIGINT, v INT")
    small = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c"), (None, "n")], "k BIGINT, s STRING")
    for how in ("inner", "left"):
        want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
        got = Counter(tuple(r) for r in J.skew_join(big, small, ["k"], how, hot_share=0.01).collect())
        assert got == want


def test_hot_keys_are_bounded(spark):
    df = spark.range(10000).select((F.col("id") % 2000).alias("k"))
    hot = J.hot_keys(df.union(spark.range(5000).select(F.lit(1).alias("k"))), ["k"], hot_share=0.01)
    assert [r.k for r in hot.collect()] == [1]


def test_collapse_and_expand_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (2, None)], "x INT, y STRING")
    back = J.expand_repeats(J.collapse_repeats(df))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_pair_decisions_ignore_partitioning(spark):
    df = spark.range(20000).select((F.col("id") % 997).alias("src_id"), (F.col("id") % 1009).alias("dst_id"),
                                  F.lit(1.0).alias("label"))
    a = S.downsample_by_key(df, {1.0: 0.836})
    b = S.downsample_by_key(df.repartition(13), {1.0: 0.836})
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    folds = S.assign_folds(df).groupBy("src_id", "dst_id").agg(F.countDistinct("fold").alias("n"))
    assert folds.where(F.col("n") > 1).count() == 0
    counts = {r.fold: r["count"] for r in S.assign_folds(df.distinct()).groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2}
    share = S.holdout_split(df.distinct()).where(F.col("split") == "test").count() / df.distinct().count()
    assert 0.17 < share < 0.23


def test_thinning_keeps_every_negative(spark):
    df = spark.createDataFrame([(i, i + 1, float(i % 2)) for i in range(2000)], "src_id BIGINT, dst_id BIGINT, label DOUBLE")
    kept = S.downsample_by_key(df, {1.0: 0.836, 0.0: 1.0})
    assert kept.where("label = 0.0").count() == 1000
    assert 780 < kept.where("label = 1.0").count() < 890
