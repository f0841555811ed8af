"""Upsert jobs: keyed citation edges and keyed paper records.

Each job merges its input in batches into a ``KeyedTable``.  With the same
``out`` folder, a job that was stopped goes on after the last merged batch;
by default every run takes a fresh one.  The batches are the input's harvest quarters (citations) or the
paper-id hash buckets (papers), merged in turn; the result equals one
merge of everything, whatever the split or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import upsert as U
from citelink.session import run_folder
from citelink.sources import tables


def merge_in_batches(table: U.KeyedTable, rows: DataFrame, batch_col, merge) -> DataFrame:
    """Merge ``rows`` batch by batch, one batch per distinct ``batch_col``; the input is read once."""
    path = run_folder(table.spark, "batches")
    rows.withColumn("__batch", batch_col).write.partitionBy("__batch").parquet(path)
    labelled = table.spark.read.parquet(path).withColumn("__batch", F.col("__batch").cast("string"))
    ids = sorted(r[0] for r in labelled.select("__batch").distinct().collect())
    done = table.batches()
    for b in ids:
        if f"batch-{b}" not in done:
            merge(table, f"batch-{b}", labelled.where(F.col("__batch") == b).drop("__batch"))
    return table.read()


def citation_edges_merged(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Harvested citations upserted quarter by quarter into a keyed edge table."""
    table = U.KeyedTable(spark, out or run_folder(spark, "citation-edges"), U.EDGE_KEY)
    quarter = F.concat(F.year("harvested_at").cast("string"), F.lit("-Q"), F.quarter("harvested_at").cast("string"))
    return merge_in_batches(table, tables.citations(spark, folder), quarter, U.merge_citations)


def paper_records_upsert(spark: SparkSession, folder: str, batches: int = 4, out: str | None = None) -> DataFrame:
    """Paper records upserted in batches into a papers table keyed by id."""
    table = U.KeyedTable(spark, out or run_folder(spark, "papers"), ["paper_id"])
    bucket = F.pmod(F.xxhash64("title", "abstract"), F.lit(batches))
    return merge_in_batches(table, tables.papers(spark, folder), bucket, U.merge_papers)
