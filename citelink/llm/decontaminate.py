"""Find benchmark items in documents by fingerprints of item-sized windows.

1. Every run of five words of every document is looked up among those of
   the benchmark.  A window without any such run has similarity zero, so
   only windows around a hit go on; each is as long as the item whose run
   was hit, and starts where that item would.  It is compared with that item
   alone.
2. Windows and items get SimHash fingerprints of 64 bits over their
   weighted runs.  Fingerprints are cut into ``RADIUS + 1`` blocks: two
   that differ in ``RADIUS`` bits at most agree in a whole block, so an
   equi-join on items and blocks finds all such pairs.
3. Pairs within the radius are verified by the weighted Jaccard similarity
   of their runs.

Runs that few items have weigh more.  All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.frames import small_join, written
from citelink.llm.phrases import run_hashes, run_places, word_array

RUN = 5
#: Half of all bits differ for unrelated texts; about 10 at a similarity of 0.8.
RADIUS = 19


def _fingerprint(hash_col: str, weight: str) -> tuple[list[Column], Column]:
    """The sums to aggregate for each bit, and the fingerprint made of them."""
    bits = [F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)]
    sums = [F.sum(F.when(F.col(hash_col).bitwiseAND(b) != 0, F.col(weight)).otherwise(-F.col(weight))).alias(f"bit_{i}")
            for i, b in enumerate(bits)]
    return sums, reduce(Column.bitwiseOR, [F.when(F.col(f"bit_{i}") > 0, b).otherwise(F.lit(0).cast("long"))
                                           for i, b in enumerate(bits)])


def _blocks(fingerprint: str) -> Column:
    """Each block's number and bits."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << b - a) - 1).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _sketched(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``size``, total weight and fingerprint of each group of ``runs``."""
    sums, fingerprint = _fingerprint("hash", "weight")
    grouped = runs.groupBy(*keys, "size").agg(F.sum("weight").alias("total"), *sums)
    return grouped.select(*keys, "size", "total", fingerprint.alias("fingerprint"))


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that stands in it.

    ``docs(doc_id, text)``, ``items(item_id, text)``.  Returns ``doc_id,
    item_id, start_word, n_words, similarity`` for the most similar window of
    each pair, from ``least`` on.  Null texts are empty.  Items of fewer than
    five words can't be told from chance and match nothing.  A document that
    is shorter than an item is one window.
    """
    known = items.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") >= RUN)
    runs = known.select("item_id", F.size("words").alias("size"), F.posexplode(run_hashes(F.col("words"), RUN)).alias("at", "hash"))
    runs = written(runs, "item-runs")
    n_items = F.lit(float(max(runs.select("item_id").distinct().count(), 1)))
    weights = runs.groupBy("hash").agg(F.log1p(n_items / F.countDistinct("item_id")).alias("weight"))
    item_runs = runs.select("item_id", "size", "hash").distinct().join(weights, "hash")

    shifts = runs.select("hash", "item_id", "size", "at").distinct()
    near = small_join(run_places(docs, RUN), shifts, "hash", "inner")
    last = F.greatest(F.lit(0), F.col("n_words") - F.col("size"))
    near = near.select("doc_id", "text_key", "item_id", "size", F.least(F.greatest(F.lit(0), F.col("place") - F.col("at")), last).alias("start"))
    windows = written(near.distinct(), "windows")

    # The few documents with windows, once more with their words.
    some = windows.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    some = written(some, "window-documents")
    texts = small_join(docs.select("doc_id", "text").withColumn("text_key", F.xxhash64("text")), some, ["doc_id", "text_key"], "inner")
    texts = texts.select("doc_id", "text_key", word_array(F.col("text")).alias("words"), F.explode("windows").alias("window"))
    texts = texts.select("doc_id", "text_key", "window.start", "window.size",
                         F.explode(F.array_distinct(run_hashes(F.slice("words", F.col("window.start") + 1, F.col("window.size")), RUN))).alias("hash"))
    key = ["doc_id", "text_key", "start"]
    window_runs = small_join(texts.distinct(), weights, "hash", "left", runs.count())
    window_runs = written(window_runs.fillna({"weight": 0.0}).withColumn(
        "weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.log1p(n_items))), "window-runs")

    left = _sketched(window_runs, key).join(windows, [*key, "size"]).withColumnsRenamed({"fingerprint": "own", "total": "own_total"})
    right = written(_sketched(item_runs, ["item_id"]), "item-fingerprints")
    cut = lambda df, name: df.withColumn("part", F.explode(_blocks(name))).select("*", "part.*").drop("part")
    close = small_join(cut(left, "own"), cut(right.drop("size"), "fingerprint"), ["item_id", "block", "bits"], "inner", (RADIUS + 1) * right.count())
    close = close.where(F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
    close = close.select(*key, "size", "item_id", "own_total", "total").distinct()
    shared = close.join(window_runs.select(*key, "size", "hash", "weight"), [*key, "size"]).join(
        item_runs.select("item_id", "hash"), ["item_id", "hash"])
    shared = shared.groupBy(*key, "size", "item_id", "own_total", "total").agg(F.sum("weight").alias("both"))
    similarity = F.col("both") / (F.col("own_total") + F.col("total") - F.col("both"))
    found = shared.withColumn("similarity", similarity).where(F.col("similarity") >= least - 1e-9)
    best = F.max_by(F.struct("start", "size"), F.struct("similarity", -F.col("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best"), F.max("similarity").alias("similarity")).select(
        "doc_id", "item_id", F.col("best.start").alias("start_word"), F.col("best.size").alias("n_words"), "similarity")
