"""Numbers without gaps for the sorted values of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.session import saved


def numbered(rows: DataFrame, col: str) -> DataFrame:
    """``rows`` with ``number``: rows in the order of ``col``, numbered from 0 without gaps.

    Rows are sorted over many tasks; only the number of rows in each task
    passes through the driver.
    """
    rows = saved(rows.orderBy(col).withColumn("__at", F.monotonically_increasing_id()), "sorted")
    task = F.shiftright("__at", 33)
    first, offsets = 0, []
    for row in rows.groupBy(task.alias("__task")).count().orderBy("__task").collect():
        offsets.append((row["__task"], first))
        first += row["count"]
    starts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "__task BIGINT, __first BIGINT"))
    number = F.col("__first") + F.col("__at").bitwiseAND((1 << 33) - 1)
    return rows.withColumn("__task", task).join(starts, "__task").withColumn("number", number).drop("__at", "__task", "__first")
