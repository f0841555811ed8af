"""Keyed tables that take batches as upserts, exactly once per batch.

A ``KeyedTable`` lives in one folder and spreads its rows over buckets by
key.  Merging a batch reads and rewrites only the buckets that the batch
has rows for.  Version n of the table is a small list of which folder holds each
bucket, with the ids of all batches merged so far; it counts only once
that list is committed.  So a stop at any point leaves the last committed
version intact, and a batch whose id is already recorded is skipped:
rerunning a batch, or resuming a stream after a stop, never counts it twice.

The merge itself is a Spark aggregate over ``current UNION batch`` keyed
by the table key, so it is distributed like any other group-by.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MergeFn = Callable[[DataFrame], DataFrame]
BUCKET = "__bucket"


class KeyedTable:
    """``buckets`` should let each of them fit into a few files; ``by`` names the key columns that decide the bucket."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = 16, by: Sequence[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.buckets = buckets
        self.by = list(by or key)

    def versions(self) -> list[str]:
        """The names of the committed versions in order, through the Hadoop file system of the session."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root)]
        return sorted(n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/versions/{n}/_SUCCESS")))

    def _state(self) -> tuple[int, dict[int, str], set[str]]:
        """The last version, the folder of each bucket, and the merged batches."""
        versions = self.versions()
        if not versions:
            return 0, {}, set()
        rows = self.spark.read.parquet(f"{self.path}/versions/{versions[-1]}").collect()  # buckets and batch ids
        folders = {r["bucket"]: f"{self.path}/data/{r['folder']}/{BUCKET}={r['bucket']}" for r in rows if r["bucket"] is not None}
        return int(versions[-1].split("-")[0]), folders, {r["batch_id"] for r in rows if r["batch_id"] is not None}

    def _rows(self, folders: list[str]) -> DataFrame | None:
        return self.spark.read.parquet(*folders) if folders else None

    def read(self) -> DataFrame | None:
        """The whole table; None before the first batch with rows."""
        return self._rows(sorted(self._state()[1].values()))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int").alias(BUCKET)

    def batches(self) -> set[str]:
        return self._state()[2]

    def merge(self, batch_id: str, batch: DataFrame, combine: MergeFn) -> bool:
        """Merge ``batch`` under ``batch_id``; False when it was merged before.

        ``combine`` receives ``current UNION batch`` (batch rows already in
        table form) and returns one row per key.
        """
        version, folders, done = self._state()
        if batch_id in done:
            return False
        # A name of its own, as a merge that was stopped may have left files.
        name = f"{version + 1:08d}-{uuid.uuid4().hex[:8]}"
        touched = [r[0] for r in batch.select(self._bucket()).distinct().collect()]  # bucket numbers
        if touched:
            current = self._rows(sorted(folders[b] for b in touched if b in folders))
            merged = combine(batch if current is None else current.unionByName(batch))
            merged.select("*", self._bucket()).hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET).parquet(f"{self.path}/data/{name}")
            folders |= {b: f"{self.path}/data/{name}/{BUCKET}={b}" for b in touched}
        rows = [(b, f.split("/")[-2], None) for b, f in folders.items()] + [(None, None, i) for i in sorted(done | {batch_id})]
        self.spark.createDataFrame(rows, "bucket INT, folder STRING, batch_id STRING").coalesce(1) \
            .write.parquet(f"{self.path}/versions/{name}")
        return True


# ---------------------------------------------------------------- citation edges

EDGE_KEY = ["src_id", "dst_id"]


def edge_rows(citations: DataFrame) -> DataFrame:
    """Harvest rows in edge-table form (null cited ids left out)."""
    return (
        citations.where(F.col("dst_id").isNotNull())
        .groupBy(*EDGE_KEY)
        .agg(
            F.min("harvested_at").alias("first_harvested_at"),
            F.max("harvested_at").alias("last_harvested_at"),
            F.count(F.lit(1)).alias("harvests"),
        )
    )


def combine_edges(union: DataFrame) -> DataFrame:
    return union.groupBy(*EDGE_KEY).agg(
        F.min("first_harvested_at").alias("first_harvested_at"),
        F.max("last_harvested_at").alias("last_harvested_at"),
        F.sum("harvests").cast("long").alias("harvests"),
    )


def merge_citations(table: KeyedTable, batch_id: str, citations: DataFrame) -> bool:
    """Upsert one batch of harvested citations into the edge table."""
    return table.merge(batch_id, edge_rows(citations), combine_edges)


# ---------------------------------------------------------------- paper records

PAPER_COLS = ["paper_id", "pub_year", "title", "authors", "journal", "abstract"]


def combine_papers(union: DataFrame) -> DataFrame:
    """One record per paper id, whole and unchanged.

    Among different versions the winner has the most non-null fields, then
    the greatest (year, title, authors, journal, abstract) in Spark's
    ordering: a total order, so the pick depends on neither batch split
    nor row order, and merging a batch again changes nothing.
    """
    filled = sum((F.col(c).isNotNull().cast("int") for c in PAPER_COLS[1:]), F.lit(0))
    best = F.max(F.struct(filled.alias("filled"), *[F.col(c) for c in PAPER_COLS[1:]]))
    return union.groupBy("paper_id").agg(best.alias("r")).select(
        "paper_id", *[F.col(f"r.{c}").alias(c) for c in PAPER_COLS[1:]]
    )


def merge_papers(table: KeyedTable, batch_id: str, papers: DataFrame) -> bool:
    """Upsert one batch of paper records into the papers table."""
    return table.merge(batch_id, papers.select(*PAPER_COLS), combine_papers)
