"""Pair-keyed sampling, folds and hold-out splits.

Every decision is a function of the pair alone: the first eight hex
digits of ``md5('<salt>:<src_id>:<dst_id>')`` read as a fraction in
[0, 1).  So repeats of a pair share one decision, a pair with both
labels lands on one side, and results do not move when the data is
repartitioned or a lost task is recomputed.  Each use has its own salt,
so thinning, folds and the hold-out split are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THIN_SALT = "36"
FOLD_SALT = "fold"
HOLDOUT_SALT = "holdout"


def pair_fraction(salt: str, src: Column | None = None, dst: Column | None = None) -> Column:
    """Uniform value in [0, 1) that depends only on (salt, src_id, dst_id)."""
    src = F.col("src_id") if src is None else src
    dst = F.col("dst_id") if dst is None else dst
    digest = F.md5(F.concat_ws(":", F.lit(salt), src.cast("string"), dst.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def downsample_by_key(df: DataFrame, fractions: dict[float, float], salt: str = THIN_SALT,
                      label_col: str = "label") -> DataFrame:
    """Keep a row of label l when its pair's fraction is below ``fractions[l]``.

    Labels missing from ``fractions`` are dropped, as ``sampleBy`` does.
    """
    keep = F.lit(False)
    u = pair_fraction(salt)
    for label, share in fractions.items():
        keep = keep | ((F.col(label_col) == F.lit(float(label))) & (u < F.lit(float(share))))
    return df.where(keep)


def stratified_sample(df: DataFrame, fractions: dict[float, float], seed: int = 36,
                      label_col: str = "label") -> DataFrame:
    """Independent per-row Bernoulli sample per label (Spark's ``sampleBy``)."""
    return df.stat.sampleBy(label_col, {float(k): float(v) for k, v in fractions.items()}, seed)


def assign_folds(df: DataFrame, folds: int = 3, salt: str = FOLD_SALT, col: str = "fold") -> DataFrame:
    """Adds ``fold`` in [0, folds) from the pair alone."""
    return df.withColumn(col, F.floor(pair_fraction(salt) * folds).cast("int"))


def holdout_split(df: DataFrame, test_share: float = 0.2, salt: str = HOLDOUT_SALT,
                  col: str = "split") -> DataFrame:
    """Adds ``split``: 'test' for about ``test_share`` of the pairs, else 'train'."""
    return df.withColumn(
        col, F.when(pair_fraction(salt) < test_share, F.lit("test")).otherwise(F.lit("train"))
    )
