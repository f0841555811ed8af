"""Distinct counts over any span of days from small summaries.

Every day gets a sketch of its distinct values.  Sketches can be united,
and a value may be in both without counting twice.  So every span is the
union of two runs of days that may overlap, each as long as a power of
two.  There are only ``days * log2(days)`` such runs, and each is made of two
shorter ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.session import reliable_checkpoint

#: A sketch of 2**14 registers is off by 0.8% as a rule.
LOG_REGISTERS = 14


def day_sketches(rows: DataFrame, time: str, value: str) -> DataFrame:
    """``day, sketch`` of the distinct ``value`` on every UTC day that has rows."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time)) / 86_400).cast("int"))
    return rows.groupBy(day.alias("day")).agg(F.hll_sketch_agg(F.col(value).cast("long"), LOG_REGISTERS).alias("sketch"))


def distinct_by_span(sketches: DataFrame) -> DataFrame:
    """``first_day, last_day, n`` for any two days of ``sketches(day, sketch)``, the first one not after the last."""
    # One short row for each calendar day, whatever the number of rows.
    days = sketches.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("at"), "sketch")
    days = reliable_checkpoint(days)
    runs, n = [days.select("at", F.lit(0).alias("level"), "sketch")], days.count()
    while 2 ** len(runs) <= n:
        half = runs[-1]
        later = half.select((F.col("at") - 2 ** (len(runs) - 1)).alias("at"), F.col("sketch").alias("later"))
        runs.append(reliable_checkpoint(half.join(later, "at").select("at", F.lit(len(runs)).alias("level"), F.hll_union("sketch", "later").alias("sketch"))))
    runs = reduce(DataFrame.union, runs)
    # For each day all later ones; the level is that of the longest run that fits in between.
    spans = days.select("day", "at", F.explode(F.sequence(F.col("at"), F.lit(max(n - 1, 0)))).alias("end")).join(
        days.select(F.col("at").alias("end"), F.col("day").alias("last_day")), "end")
    spans = spans.withColumn("level", F.length(F.bin(F.col("end") - F.col("at") + 1)) - 1)
    spans = spans.withColumn("second", (F.col("end") + 1 - F.pow(F.lit(2), F.col("level"))).cast("int"))
    second = runs.select(F.col("at").alias("second"), "level", F.col("sketch").alias("other"))
    found = spans.join(runs, ["at", "level"]).join(second, ["second", "level"])
    return found.select(F.col("day").alias("first_day"), "last_day", F.hll_sketch_estimate(F.hll_union("sketch", "other")).cast("double").alias("n"))
