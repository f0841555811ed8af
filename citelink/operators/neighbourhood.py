"""What the citation graph says about a pair of papers: the neighbours they share.

Most papers have short neighbour lists.  Pairs of these get both lists and
compare them.  The lists of hot papers are too long to hold or to copy to every pair.
So their pairs ask single questions instead: for each paper on the shorter
list, does the edge exist that would make it a shared one?  All questions
of all pairs are answered by one join with the edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.operators.joins import hot_keys, skew_join
from citelink.session import reliable_checkpoint, saved

COUNTS = ["src_cites", "dst_cited_by", "common_cited", "common_citing", "between"]
#: Longer lists of neighbours aren't copied to pairs.
LONGEST_LIST = 1_000


def _listed_neighbours(edges: DataFrame, longest: int) -> DataFrame:
    """``paper_id, cites, out, cited, into`` of every paper with edges: how many papers it cites and is cited by, and which; null if there are more than ``longest``."""
    sides = []
    for end, other, n, near in (("src_id", "dst_id", "cites", "out"), ("dst_id", "src_id", "cited", "into")):
        own = edges.select(F.col(end).alias("paper_id"), F.col(other).alias("near"))
        counts = reliable_checkpoint(own.groupBy("paper_id").agg(F.count(F.lit(1)).alias(n)))
        short = skew_join(own, counts.where(F.col(n) <= longest).select("paper_id"), ["paper_id"])
        sides.append(counts.join(short.groupBy("paper_id").agg(F.collect_list("near").alias(near)), "paper_id", "left"))
    return saved(sides[0].join(sides[1], "paper_id", "full"), "neighbours")


def shared_neighbours(pairs: DataFrame, edges: DataFrame, longest: int = LONGEST_LIST) -> DataFrame:
    """``src_id, dst_id`` and the five ``COUNTS`` of every distinct pair of ``pairs``.

    ``edges`` holds distinct citations.  The citation from ``src_id`` to
    ``dst_id`` itself is left out of all counts, so that they don't tell whether it exists.

    * ``src_cites``: papers that the source cites
    * ``dst_cited_by``: papers that cite the target
    * ``common_cited``: papers that both cite
    * ``common_citing``: papers that cite both
    * ``between``: papers that the source cites and that cite the target

    Lists of up to ``longest`` neighbours are compared as a whole.
    """
    nodes = _listed_neighbours(edges, longest)
    pairs = pairs.select("src_id", "dst_id").where("src_id is not null and dst_id is not null").distinct()
    pairs = saved(pairs.join(edges.withColumn("own", F.lit(1)), ["src_id", "dst_id"], "left"), "pairs")
    hot, n = {}, pairs.count()
    for end in ("src", "dst"):
        hot[end] = hot_keys(pairs, [f"{end}_id"], total=n)
    for end in ("src", "dst"):
        pairs = skew_join(pairs, nodes.select(*[F.col(c).alias(f"{end}_{c}") for c in nodes.columns]).withColumnRenamed(f"{end}_paper_id", f"{end}_id"),
                          [f"{end}_id"], "left", hot=hot[end])

    def listed(near: str, n: str) -> Column:  # papers without edges have empty lists
        return F.when(F.col(n).isNull(), F.array().cast("array<long>")).otherwise(F.col(near))

    src_out, dst_out = (listed(f"{end}_out", f"{end}_cites") for end in ("src", "dst"))
    src_into, dst_into = (listed(f"{end}_into", f"{end}_cited") for end in ("src", "dst"))
    others = F.array_remove(src_out, F.col("dst_id"))
    pairs = saved(pairs.select(
        "src_id", "dst_id", *[F.coalesce(c, F.lit(0)).alias(name) for c, name in (
            ("own", "own"), ("src_cites", "cites"), ("src_cited", "src_cited"), ("dst_cited", "cited"))],
        F.array_size(F.array_intersect(others, dst_out)).alias("common_cited"),
        F.array_size(F.array_remove(F.array_intersect(src_into, dst_into), F.col("src_id"))).alias("common_citing"),
        F.array_size(F.array_intersect(F.array_remove(others, F.col("src_id")), dst_into)).alias("between")), "listed-pairs")

    # Pairs with a long list ask along what the source cites; these lists are mostly short.
    asked = []
    cited_papers = edges.select("src_id", F.col("dst_id").alias("near"))
    for kind, x, y in (("common_cited", "dst_id", "near"), ("between", "near", "dst_id")):
        out = skew_join(pairs.where(F.col(kind).isNull()).select("src_id", "dst_id"), cited_papers, ["src_id"]).where("near != dst_id")
        asked.append(out.select("src_id", "dst_id", F.lit(kind).alias("kind"), F.col(x).alias("x"), F.col(y).alias("y")).where("not (x = src_id and y = dst_id)"))
    # They also ask along what cites the end that fewer papers cite.
    fewer = F.col("src_cited") <= F.col("cited")
    ends = pairs.where("common_citing is null").select("src_id", "dst_id", F.when(fewer, F.col("src_id")).otherwise(F.col("dst_id")).alias("end"),
                        F.when(fewer, F.col("dst_id")).otherwise(F.col("src_id")).alias("y"))
    citing_papers = edges.select(F.col("dst_id").alias("end"), F.col("src_id").alias("x"))
    asked.append(skew_join(ends, citing_papers, ["end"]).where("x != src_id").select("src_id", "dst_id", F.lit("common_citing").alias("kind"), "x", "y"))

    asked = reliable_checkpoint(reduce(DataFrame.union, asked))
    found = skew_join(asked, edges.select(F.col("src_id").alias("x"), F.col("dst_id").alias("y")), ["x", "y"])
    kinds = ("common_cited", "common_citing", "between")
    counts = found.groupBy("src_id", "dst_id").agg(*[F.count_if(F.col("kind") == k).alias(f"asked_{k}") for k in kinds])
    result = pairs.join(counts, ["src_id", "dst_id"], "left")
    return result.select("src_id", "dst_id", (F.col("cites") - F.col("own")).alias("src_cites"), (F.col("cited") - F.col("own")).alias("dst_cited_by"),
                         *[F.coalesce(k, f"asked_{k}", F.lit(0)).cast("long").alias(k) for k in kinds])
