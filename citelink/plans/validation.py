"""Validation and audit jobs over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.operators import pairs as P
from citelink.operators import quality as Q
from citelink.session import run_folder
from citelink.sources import tables


def pair_truth_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled pair row, marked when the same directed pair was harvested."""
    return P.pair_truth_overlap(tables.pair_labels(spark, folder), tables.citations(spark, folder))


def label_truth_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs counted by filled label and by harvested-citation status."""
    pairs = tables.pair_labels(spark, folder)
    overlap = P.fill_missing_labels(P.pair_truth_overlap(pairs, tables.citations(spark, folder)))
    total = pairs.select(F.count(F.lit(1))).scalar()
    return (
        overlap.groupBy(F.col("label").alias("label_filled"), "in_citations")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct(F.struct("src_id", "dst_id")).alias("distinct_pairs"),
        )
        .withColumn("share", F.col("pairs") / total)
    )


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Ids in labelled pairs and citations that name no known paper, per table and side."""
    papers = tables.papers(spark, folder)
    return Q.dangling_ids(tables.pair_labels(spark, folder), papers, "pair_labels").unionByName(
        Q.dangling_ids(tables.citations(spark, folder), papers, "citations")
    )


def conflicting_pair_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs given both a positive and a negative label."""
    return Q.conflicting_labels(tables.pair_labels(spark, folder))


def cited_paper_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Harvest rows, distinct citing papers and self-citations per cited paper."""
    return Q.cited_counts(tables.citations(spark, folder))


def cited_paper_hot_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all citation rows held by each cited paper, to size the salting of joins on the cited end."""
    return Q.cited_shares(tables.citations(spark, folder))


def paper_text_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which papers rows have a year, a title and authors, and the share of labelled pairs with text at both ends."""
    return Q.text_coverage(tables.papers(spark, folder), tables.pair_labels(spark, folder))


def paper_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Paper ids held by two or more papers rows, with versions and differing columns."""
    return Q.paper_versions(tables.papers(spark, folder)).where(F.col("rows") > 1)


def pair_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each labelled-pair data problem, before training."""
    return Q.pair_problems(tables.pair_labels(spark, folder), tables.papers(spark, folder))


def validate_papers(papers: DataFrame, out: str) -> DataFrame:
    """Write flagged rows to ``out/flagged`` and problem-free rows to
    ``out/clean``; return the flagged table as written."""
    flagged = Q.paper_problems(papers)
    flagged.write.mode("overwrite").parquet(f"{out}/flagged")
    # A row is clean when none of its own problems fired; a conflicting id
    # flags every row of the id, so those ids are excluded whole.
    conflict_ids = Q.paper_versions(papers).where(F.col("versions") > 1).select("paper_id")
    clean = (
        papers.join(conflict_ids, "paper_id", "left_anti")
        .where(F.col("pub_year").between(1992, 2003) & Q.has_text("title") & Q.has_text("authors"))
    )
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    return papers.sparkSession.read.parquet(f"{out}/flagged")


def paper_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every papers row's problems for the text comparison, one row per problem.

    The flagged rows and the clean papers are written apart under a fresh
    folder of the checkpoint root.
    """
    return validate_papers(tables.papers(spark, folder), run_folder(spark, "paper-validation"))
