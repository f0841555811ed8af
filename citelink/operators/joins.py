"""Joins that stay balanced when one key holds a large share of the rows.

Citation data is heavy-tailed: a handful of papers are the cited end of a
large share of all pairs.  A plain shuffle join sends every row of such a
key to one task.  ``skew_join`` finds the hot keys first (an aggregate
with map-side combine, so it is cheap), splits each hot key's rows of the
large side over several salt values, and copies the matching rows of the
small side once per salt value.  Cold keys keep salt 0 and join as usual.

The hot-key table has at most ``1 / hot_share`` rows (every hot key holds
more than ``hot_share`` of the rows), so broadcasting it is safe at any
data size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SALT = "__salt"
SPLITS = "__splits"
COPIES = "__copies"


def hot_keys(df: DataFrame, keys: Sequence[str], hot_share: float = 1e-3,
             max_splits: int = 1024, total: int | None = None, rows: str | None = None) -> DataFrame:
    """Keys holding more than ``hot_share`` of the rows of ``df``.

    Returns ``keys`` plus ``__splits``, the number of salt values the key's
    rows are spread over (about one split per ``hot_share`` of the rows).

    The table is computed eagerly and handed back as a small local table:
    at most ``1 / hot_share`` keys can each hold more than ``hot_share`` of
    the rows, so its size is bounded whatever the data size, and later
    plans carry a literal table instead of a second copy of ``df``'s plan.
    ``total`` may pass the row count of ``df`` when it is already known.
    Where rows are counted by key already, ``rows`` names the column of counts.
    """
    keys = list(keys)
    if total is None:
        total = df.count() if rows is None else df.agg(F.sum(rows)).first()[0] or 0
    per_split = max(total * hot_share, 1.0)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    hot = (
        df.where(not_null)
        .groupBy(*keys)
        .agg((F.count(F.lit(1)) if rows is None else F.sum(rows)).alias("__rows"))
        .where(F.col("__rows") > F.lit(per_split))
        .select(
            *keys,
            F.least(
                F.lit(max_splits),
                F.greatest(F.lit(2), F.ceil(F.col("__rows") / F.lit(per_split))),
            ).cast("int").alias(SPLITS),
        )
    )
    schema = hot.schema
    return df.sparkSession.createDataFrame(hot.collect(), schema)


def skew_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
              hot_share: float = 1e-3, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` split over salts.

    ``how`` is ``inner`` or ``left``.  Each row of ``big`` meets exactly one
    copy of its key's ``small`` rows, so the result equals the plain join.
    The salt is a hash of the ``big`` row's scalar columns, so it is the
    same when a lost task is recomputed; equal hashes only cost balance,
    never correctness.

    ``hot`` may pass hot keys computed earlier (``hot_keys``), for instance
    from the table ``big`` was derived from, so ``big`` is not evaluated
    an extra time just to find them.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(big, keys, hot_share) if hot is None else hot)
    big_cols = [f.name for f in big.schema.fields
                if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]
    salted_big = (
        big.join(hot, keys, "left")
        .withColumn(
            SALT,
            F.when(F.col(SPLITS).isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in big_cols]), F.col(SPLITS))
            ).cast("int"),
        )
        .drop(SPLITS)
    )
    salted_small = (
        small.join(hot, keys, "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(F.col(SPLITS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(SPLITS) - 1)
                )
            ),
        )
        .drop(SPLITS)
    )
    return salted_big.join(salted_small, keys + [SALT], how).drop(SALT)


def collapse_repeats(df: DataFrame, copies_col: str = COPIES) -> DataFrame:
    """One row per distinct whole row, with the number of copies.

    The aggregate combines map-side, so a row repeated many times never
    travels as many rows.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def expand_repeats(df: DataFrame, copies_col: str = COPIES) -> DataFrame:
    """Undo ``collapse_repeats``: emit each row ``copies_col`` times."""
    return (
        df.withColumn(copies_col, F.explode(F.array_repeat(F.lit(1), F.col(copies_col).cast("int"))))
        .drop(copies_col)
    )
