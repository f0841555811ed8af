"""Raw-line jobs: typed readers, the quarantine and the whole ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.session import run_folder
from citelink.sources import raw_lines as R
from citelink.sources import tables


def read_labeled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typed labelled pairs parsed from raw space-delimited lines."""
    return R.parse_pairs(tables.raw_lines(spark, folder))


def read_citation_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Typed citation edges parsed from raw tab-delimited lines."""
    return R.parse_edges(tables.raw_lines(spark, folder))


def read_paper_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed paper records parsed from raw CSV records."""
    return R.parse_nodes(tables.raw_lines(spark, folder))


def malformed_input_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines the readers cannot parse completely, with the first reason."""
    return R.malformed_lines(tables.raw_lines(spark, folder))


def ingest(raw: DataFrame, out: str) -> DataFrame:
    """Parse every raw line, write the typed tables and the quarantine, and
    return counts per kind.

    Written under ``out``: ``pair_labels``, ``citations`` and ``papers``
    (clean lines only, with their ``line_id``) and ``quarantine`` (line id,
    kind, reason and the raw line).  The reason is a column expression, so
    splitting clean from quarantined lines needs no join.
    """
    annotated = raw.withColumn("reason", R.malformed_reason())
    clean = annotated.where(F.col("reason").isNull())
    R.parse_pairs(clean).write.mode("overwrite").parquet(f"{out}/pair_labels")
    R.parse_edges(clean).write.mode("overwrite").parquet(f"{out}/citations")
    R.parse_nodes(clean).write.mode("overwrite").parquet(f"{out}/papers")
    annotated.where(F.col("reason").isNotNull()).select("line_id", "kind", "reason", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    kind, line = F.col("kind"), F.col("line")
    comment = (kind == "edge") & R.is_edge_comment(line)
    parsed = ~((kind == "edge") & (comment | (line == "")))
    bad = F.col("reason").isNotNull()
    return annotated.groupBy("kind").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(comment).alias("comments"),
        F.count_if(parsed).alias("parsed"),
        F.count_if(bad).alias("quarantined"),
        F.count_if(parsed & ~bad).alias("clean"),
    )


def ingest_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whole read job over the raw lines; writes under a fresh folder."""
    return ingest(tables.raw_lines(spark, folder), run_folder(spark, "ingest"))
