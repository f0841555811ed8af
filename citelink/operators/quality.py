"""Data-quality checks of papers, labelled pairs and citations.

Each check aggregates before it joins: ids are counted per value with a
map-side combined aggregate, and only those per-id counts meet the
papers table, so hot ids never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.operators.joins import collapse_repeats, skew_join

PAPER_COLUMNS = ["paper_id", "pub_year", "title", "authors", "journal", "abstract"]


def dangling_ids(table: DataFrame, papers: DataFrame, table_name: str) -> DataFrame:
    """Non-null ids on each side of ``table`` that match no papers row."""
    ids = papers.select("paper_id").distinct()
    parts = []
    for side in ("src", "dst"):
        counts = (
            table.where(F.col(f"{side}_id").isNotNull())
            .groupBy(F.col(f"{side}_id").alias("paper_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        parts.append(
            counts.join(ids, "paper_id", "left_anti").select(
                F.lit(table_name).alias("source_table"), F.lit(side).alias("side"), "paper_id", "rows"
            )
        )
    return parts[0].unionByName(parts[1])


def conflicting_labels(pairs: DataFrame) -> DataFrame:
    """Pairs with at least one 1.0 and one 0.0 label, with both counts."""
    return (
        pairs.where(F.col("dst_id").isNotNull() & F.col("label").isin(0.0, 1.0))
        .groupBy("src_id", "dst_id")
        .agg(
            F.count_if(F.col("label") == 1.0).alias("positives"),
            F.count_if(F.col("label") == 0.0).alias("negatives"),
        )
        .where((F.col("positives") > 0) & (F.col("negatives") > 0))
    )


def cited_counts(edges: DataFrame) -> DataFrame:
    """Per cited paper: harvest rows, distinct citing papers, self-citations."""
    per_pair = (
        edges.where(F.col("dst_id").isNotNull())
        .groupBy("dst_id", "src_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_pair.groupBy("dst_id").agg(
        F.sum("n").alias("harvest_rows"),
        F.count(F.lit(1)).alias("citing_papers"),
        F.coalesce(F.sum(F.when(F.col("src_id") == F.col("dst_id"), F.col("n"))), F.lit(0)).alias("self_citations"),
    )


def paper_versions(papers: DataFrame) -> DataFrame:
    """Per paper id: rows, distinct versions and the columns that differ."""
    versions = papers.groupBy(*PAPER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    others = sorted(c for c in PAPER_COLUMNS if c != "paper_id")
    aggs = [F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs += [
            F.min(c).alias(f"__min_{c}"), F.max(c).alias(f"__max_{c}"),
            F.count_if(F.col(c).isNull()).alias(f"__nulls_{c}"),
        ]
    per_id = versions.groupBy("paper_id").agg(*aggs)
    differs = [
        F.when(
            (F.col(f"__min_{c}") != F.col(f"__max_{c}"))
            | ((F.col(f"__nulls_{c}") > 0) & (F.col(f"__nulls_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in others
    ]
    return per_id.select(
        "paper_id", "rows", "versions",
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing"),
    )


def has_text(name: str) -> Column:
    """Whether the column isn't null and holds more than white space of any kind."""
    return F.coalesce(F.col(name).rlike(r"(?U)\S"), F.lit(False))


def paper_problems(papers: DataFrame, first_year: int = 1992, last_year: int = 2003) -> DataFrame:
    """One row per (papers row, problem) for the problems that make a
    record unusable for text comparison."""
    conflicted = paper_versions(papers).where(F.col("versions") > 1).select(
        "paper_id", F.lit(True).alias("__conflict"))
    y = F.col("pub_year")
    flagged = papers.join(conflicted, "paper_id", "left")
    problems = F.array(
        F.when(y.isNull(), F.lit("no_year")),
        F.when(y.isNotNull() & ((y < first_year) | (y > last_year)), F.lit("bad_year")),
        F.when(~has_text("title"), F.lit("no_title")),
        F.when(~has_text("authors"), F.lit("no_authors")),
        F.when(F.col("__conflict"), F.lit("conflicting_id")),
    )
    return flagged.select(
        "paper_id", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem"),
        "pub_year", "title",
    )


PAIR_PROBLEMS = ["null_label", "nan_label", "other_label", "null_dst", "self_pair",
                 "unknown_src", "unknown_dst", "repeat_row", "both_labels"]


def pair_problems(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Row counts of each labelled-pair problem; every problem listed."""
    collapsed = collapse_repeats(pairs.select("src_id", "dst_id", "label"), "n")
    ids = papers.select("paper_id").distinct()

    def known(side: str) -> DataFrame:
        return ids.select(F.col("paper_id").alias(f"{side}_id"), F.lit(True).alias(f"__known_{side}"))

    flagged = skew_join(collapsed, known("src"), ["src_id"], "left")
    flagged = skew_join(flagged, known("dst"), ["dst_id"], "left")
    lab = F.col("label")
    n = F.col("n")
    row_counts = flagged.agg(
        F.sum(F.when(lab.isNull(), n).otherwise(0)).alias("null_label"),
        F.sum(F.when(F.isnan(lab), n).otherwise(0)).alias("nan_label"),
        F.sum(F.when(lab.isNotNull() & ~F.isnan(lab) & ~lab.isin(0.0, 1.0), n).otherwise(0)).alias("other_label"),
        F.sum(F.when(F.col("dst_id").isNull(), n).otherwise(0)).alias("null_dst"),
        F.sum(F.when(F.col("src_id") == F.col("dst_id"), n).otherwise(0)).alias("self_pair"),
        F.sum(F.when(F.col("src_id").isNotNull() & F.col("__known_src").isNull(), n).otherwise(0)).alias("unknown_src"),
        F.sum(F.when(F.col("dst_id").isNotNull() & F.col("__known_dst").isNull(), n).otherwise(0)).alias("unknown_dst"),
        F.sum(n - 1).alias("repeat_row"),
    )
    both = conflicting_labels(pairs).select(F.count(F.lit(1))).scalar()
    wide = row_counts.withColumn("both_labels", both)
    stacked = F.expr("stack({}, {})".format(
        len(PAIR_PROBLEMS), ", ".join(f"'{p}', CAST(coalesce({p}, 0) AS BIGINT)" for p in PAIR_PROBLEMS)))
    return wide.select(stacked.alias("problem", "rows"))


def cited_shares(edges: DataFrame) -> DataFrame:
    """``dst_id, rank, harvest_rows, share``: how many of all ``edges`` rows each cited paper holds.

    Papers with equal counts share a rank.  Only the distinct counts are put
    in one order; ``k`` of them need at least ``k * k / 2`` rows, so they
    stay few.
    """
    total = edges.select(F.count(F.lit(1))).scalar()
    held = edges.where("dst_id is not null").groupBy("dst_id").agg(F.count(F.lit(1)).alias("harvest_rows"))
    higher = Window.orderBy(F.desc("harvest_rows")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = held.groupBy("harvest_rows").agg(F.count(F.lit(1)).alias("papers")).select(
        "harvest_rows", (F.lit(1) + F.coalesce(F.sum("papers").over(higher), F.lit(0))).alias("rank"))
    return held.join(ranks, "harvest_rows").select("dst_id", "rank", "harvest_rows", (F.col("harvest_rows") / total).alias("share"))


def text_coverage(papers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Whether each ``papers`` row has a year, a title and authors, and the share of ``pairs`` with usable text at both ends.

    An end is usable when one row of its paper has all three.  The share is
    null without pairs.
    """
    rows = papers.select("paper_id", F.col("pub_year").isNotNull().alias("has_year"), has_text("title").alias("has_title"),
                         has_text("authors").alias("has_authors"))
    usable = rows.where("has_year and has_title and has_authors").select("paper_id").distinct()
    counted = pairs.groupBy("src_id", "dst_id").agg(F.count(F.lit(1)).alias("n"))
    for end in ("dst_id", "src_id"):
        counted = skew_join(counted, usable.withColumnRenamed("paper_id", end), [end])
    total = pairs.select(F.count(F.lit(1))).scalar()
    share = counted.select(F.coalesce(F.sum("n"), F.lit(0))).scalar() / F.nullif(total, F.lit(0))
    return rows.withColumn("usable_pair_share", share)
