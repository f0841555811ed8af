"""Jobs on the citation graph alone: who stands where among the papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.operators import graph as G
from citelink.operators.spans import day_sketches, distinct_by_span
from citelink.session import reliable_checkpoint, run_folder
from citelink.sources import tables


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return G.known_edges(tables.citations(spark, folder), tables.papers(spark, folder))


def paper_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """The standing of every paper, where a citation from a highly ranked paper counts for more."""
    return G.pagerank(G.paper_ids(tables.papers(spark, folder)), _edges(spark, folder))


def paper_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """How deep every paper lies in the densely linked centre of the citation graph."""
    return G.core_numbers(G.paper_ids(tables.papers(spark, folder)), reliable_checkpoint(G.links_of(_edges(spark, folder))))


def citation_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The fields within the citation graph: groups of papers that cite each other more than the rest."""
    return G.communities(G.paper_ids(tables.papers(spark, folder)), G.links_of(_edges(spark, folder)))


def cocited_papers(spark: SparkSession, folder: str) -> DataFrame:
    """For every paper the ten papers most cited together with it, by how often either is cited."""
    return G.cited_together(_edges(spark, folder), k=10)


def author_h_index(spark: SparkSession, folder: str) -> DataFrame:
    """Papers, citations received and h-index of every author."""
    return G.author_standing(tables.papers(spark, folder), tables.citations(spark, folder))


def citing_papers_by_span(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """About how many papers cited others within any span of days.

    The daily summaries are written to ``summaries``, by default a new
    folder, and all spans are answered from them.
    """
    path = summaries or run_folder(spark, "citing-papers-by-day")
    day_sketches(tables.citations(spark, folder), "harvested_at", "src_id").write.parquet(path)
    spans = distinct_by_span(spark.read.parquet(path))
    return spans.withColumnRenamed("n", "citing_papers")
