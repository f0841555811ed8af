"""Typed readers for the four input tables of a citation graph.

Every table is read with a declared schema, never inferred, so a file
with a drifting type fails loudly instead of silently changing a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAPERS_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.LongType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("authors", T.StringType()),
        T.StructField("journal", T.StringType()),
        T.StructField("abstract", T.StringType()),
    ]
)

PAIR_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("src_id", T.LongType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
    ]
)

CITATIONS_SCHEMA = T.StructType(
    [
        T.StructField("src_id", T.LongType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("harvested_at", T.TimestampType()),
    ]
)

RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "papers": PAPERS_SCHEMA,
    "pair_labels": PAIR_LABELS_SCHEMA,
    "citations": CITATIONS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def papers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "papers")


def pair_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pair_labels")


def citations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "citations")


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")
