"""Operators on paper pairs: labels, enrichment with node attributes, overlap.

A *pair* table has ``src_id`` (citing paper), ``dst_id`` (cited paper) and
usually ``label`` (1.0 cites, 0.0 does not).  A *node* table has one row
per papers record, keyed by ``paper_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.operators.joins import COPIES, collapse_repeats, expand_repeats, hot_keys, skew_join

NODE_ATTRS = ("pub_year", "title", "authors")


def fill_missing_labels(df: DataFrame, col: str = "label", value: float = 0.0) -> DataFrame:
    """Turn null and NaN labels into ``value``; every other value is kept."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c))


def label_edges(edges: DataFrame, value: float = 1.0) -> DataFrame:
    """Give every true edge a constant label: ``src_id, dst_id, label``."""
    return edges.select("src_id", "dst_id", F.lit(value).cast("double").alias("label"))


def hot_ends(pairs: DataFrame, hot_share: float = 1e-3) -> list[DataFrame]:
    """``hot_keys`` of the source ids and of the target ids, found in one scan of ``pairs``.

    At most ``1 / hot_share`` ids of each end can be hot, so only the most
    frequent ones are fetched, and the number of all pairs with them.
    """
    known = pairs.where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    counts = known.groupingSets([["src_id"], ["dst_id"], []], "src_id", "dst_id").agg(F.count(F.lit(1)).alias("n"))
    most = counts.orderBy(F.desc("n")).limit(int(2 / hot_share) + 1).collect()
    total = max((row["n"] for row in most), default=0)
    local = pairs.sparkSession.createDataFrame(most, counts.schema)
    return [hot_keys(local, [end], hot_share, total=total, rows="n") for end in ("src_id", "dst_id")]


def join_ends(pairs: DataFrame, nodes: DataFrame, cols: Sequence[str],
              node_copies: str | None = None, hot_share: float = 1e-3, distinct: bool = False,
              dst_cols: Sequence[str] | None = None, result: Sequence[Column] | None = None,
              hot: Sequence[DataFrame] | None = None) -> DataFrame:
    """Attach node columns to both ends of every pair.

    ``nodes`` is keyed by ``paper_id``.  Each pair row is inner-joined to
    the node rows of its source (columns ``src_<col>``) and of its target
    (``dst_<col>``); a null or unknown id drops the row, repeated pair rows
    stay repeated and a paper id on k node rows multiplies the row by k.
    When ``node_copies`` names a count column, a node row stands for that
    many identical rows.

    Exact repeats of a pair row are collapsed before the joins and expanded
    after them, and hot ids are split over salts (``skew_join``), so a
    heavily cited paper never lands in one task.  With ``distinct``, a
    repeated pair row counts once.

    Pairs carry the source's columns to the target, so these should be short;
    ``dst_cols`` names other ones for the target.  ``result`` has columns made
    of both ends' to be returned in their place; they are computed once for all repeats.
    ``hot`` may pass the hot ids of both ends (``hot_ends``).
    """
    dst_cols = cols if dst_cols is None else dst_cols
    pair_cols = pairs.columns
    known = pairs.where(F.col("src_id").isNotNull() & F.col("dst_id").isNotNull())
    collapsed = known.distinct() if distinct else collapse_repeats(known)

    def joined_to(rows: DataFrame, prefix: str, own: Sequence[str], hot: DataFrame) -> DataFrame:
        key = f"{prefix}id"
        sel = [F.col("paper_id").alias(key)] + [F.col(c).alias(f"{prefix}{c}") for c in own]
        if not node_copies:
            return skew_join(rows, nodes.select(*sel), [key], hot=hot)
        rows = skew_join(rows, nodes.select(*sel, F.col(node_copies).alias("__node_copies")), [key], hot=hot)
        copies = F.col(COPIES) * F.col("__node_copies") if COPIES in rows.columns else F.col("__node_copies")
        return rows.withColumn(COPIES, copies).drop("__node_copies")

    # Hot ids of both ends are found on the pair rows themselves: a scan
    # with map-side counts, where the collapsed table would cost a shuffle
    # per look.  Repeats only weigh a key more, which changes balance,
    # never the result.
    if hot is None:
        total = known.count()
        hot = [hot_keys(known, [end], hot_share, total=total) for end in ("src_id", "dst_id")]
    hot_src, hot_dst = hot
    joined = joined_to(joined_to(collapsed, "src_", cols, hot_src), "dst_", dst_cols, hot_dst)
    out_cols = [c for c in pair_cols if c not in ("src_id", "dst_id")]
    if result is None:
        out_cols += ["src_id", *[f"src_{c}" for c in cols], "dst_id", *[f"dst_{c}" for c in dst_cols]]
    else:
        out_cols += ["src_id", "dst_id", *result]
    joined = joined.select(*out_cols, *[c for c in joined.columns if c == COPIES])
    return expand_repeats(joined) if COPIES in joined.columns else joined


def enrich_pairs(pairs: DataFrame, papers: DataFrame, cols: Sequence[str] = NODE_ATTRS) -> DataFrame:
    """Labelled pairs with year, title and authors of both papers.

    Columns: the pair's other columns (``label`` first), then ``src_id``,
    ``src_<col>``..., ``dst_id``, ``dst_<col>``....
    """
    return join_ends(pairs, papers, cols)


def distinct_enriched_pairs(pairs: DataFrame, nodes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``label, src_id, dst_id`` with ``cols`` of both papers, without whole-row repeats; missing labels are negatives.

    Distinct pairs joined to distinct node rows are distinct already, so
    repeats go before the joins, while the rows are still short.
    """
    filled = fill_missing_labels(pairs.select("src_id", "dst_id", "label"))
    return join_ends(filled, distinct_rows(nodes.select("paper_id", *cols)), cols, distinct=True)


def pair_truth_overlap(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Mark each pair row with whether the same directed pair is a true edge.

    Adds ``in_citations`` and ``harvests`` (edge rows with that pair).
    Edges are counted per pair first, map-side, so the join side has one
    row per distinct edge.
    """
    counts = (
        edges.where(F.col("dst_id").isNotNull())
        .groupBy("src_id", "dst_id")
        .agg(F.count(F.lit(1)).alias("harvests"))
    )
    others = [c for c in pairs.columns if c not in ("src_id", "dst_id")]
    joined = skew_join(collapse_repeats(pairs), counts, ["src_id", "dst_id"], "left")
    return expand_repeats(joined).select(
        "src_id", "dst_id", *others,
        F.col("harvests").isNotNull().alias("in_citations"),
        F.coalesce(F.col("harvests"), F.lit(0)).cast("long").alias("harvests"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats; nulls equal nulls."""
    return df.distinct()


def class_counts(df: DataFrame, col: str = "label") -> DataFrame:
    """Rows per label."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
