"""Mix sources to target weights by Pareto order sampling.

Each source gets a target, a number of words that the mix takes from it.
Within a source every document has an expected number of copies: its
preference times a factor common to the source, up to ``most``.  The whole
part of it is certain.  For the rest, documents are ranked by random odds
divided by their inclusion odds, and the first ones are taken until the
source's target is met.

Long documents would make that last step coarse.  Those above a
thousandth of their source, a thousand at most, draw first, in classes of
similar size from the longest down, each class making up for what the one
before left.  The others then fill the rest of the target.  Everything is
sums by source and class; no source is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm.frames import small_join, written

SPACE = " \t\n\x0b\f\r"
#: Documents above this share of their source draw one by one.
LONG = 0.001
#: Steps of the ranking within a source; only the step in which the target is met is sorted.
STEPS = 65_536


def count_words(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for a null text."""
    begun = F.ltrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.length(F.regexp_replace(begun, r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "w")).cast("long")


def repeated_weights(rows: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight`` for every source of ``rows``: in order of code points, null last, they take ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return rows.select("source").distinct().select("source", F.get(turn, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def shared_out(shares: DataFrame, total: str, weight: str, most: str, within: list[str], name: str) -> DataFrame:
    """Share ``total`` among the rows of a small table by ``weight``, none getting more than its ``most``.

    What a full row can't take goes to the others by weight.  ``within``
    names columns whose groups have a total each.  The share is the new
    column ``name``.
    """
    fills = Window.partitionBy(*within).orderBy(F.try_divide(most, weight).asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*within)
    # With the rows in the order in which they fill up, the level rises up to the first row that stays below its most.
    left = F.col(total) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    open_weight = F.sum(weight).over(group) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    levels = shares.withColumn("_level", F.when(open_weight > 0, left / F.greatest(open_weight, F.lit(1e-300))))
    level = F.max("_level").over(group)
    return levels.withColumn(name, F.least(F.col(most), F.coalesce(level * F.col(weight), F.lit(0.0)))).drop("_level")


def mix(rows: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``rows(doc_id, source, size, preference)``: ``size`` in words, null as 0;
    ``preference``, with a few thousand different values at most, says how
    much likelier a document is than one with 1 (null as 1, negative as 0).
    ``weights(source, weight)``: sources without a weight get nothing.

    The mix has ``share`` times the words of all rows.  Sources share them by
    weight, but none gives more than ``most`` times its own size.  Returns
    ``doc_id, source, size, source_size, target, copies`` for every row;
    ``copies`` is a whole number up to ``most`` rounded up.  Rows that repeat
    both id and size draw together.  The same rows and seed give the same mix.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    liking = F.greatest(F.coalesce(F.col("preference").cast("double"), F.lit(1.0)), F.lit(0.0))
    rows = rows.select("doc_id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), key.alias("_source"), liking.alias("_liking"))
    classes = written(rows.groupBy("_source", "_liking").agg(F.sum("size").cast("double").alias("words")), "mix-classes")
    sources = classes.groupBy("_source").agg(F.sum("words").alias("source_size"))
    weights = weights.groupBy(key.alias("_source")).agg(F.max(F.col("weight").cast("double")).alias("weight"))
    sources = sources.join(weights, "_source", "left").fillna({"weight": 0.0})
    sources = sources.withColumns({"most": F.col("source_size") * most, "total": F.sum("source_size").over(Window.partitionBy()) * share})
    sources = shared_out(sources, "total", "weight", "most", [], "target").select("_source", "source_size", "target")
    classes = classes.join(sources, "_source").withColumns({"most": F.col("words") * most, "weight": F.col("words") * F.col("_liking")})
    classes = shared_out(classes, "target", "weight", "most", ["_source"], "taken")
    expected = F.when(F.col("words") > 0, F.col("taken") / F.greatest("words", F.lit(1.0))).otherwise(0.0)
    classes = written(classes.select("_source", "_liking", "source_size", "target", expected.alias("_expected")), "mix-shares")

    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    chance = F.col("_expected") - F.col("_certain")
    odds = (u / (1 - u)) / (F.col("_chance") / (1 - F.col("_chance")))
    drawn = small_join(rows, classes, ["_source", "_liking"], "left").withColumn("_certain", F.floor("_expected")).withColumn("_chance", chance)
    open_ = (F.col("_chance") > 0) & (F.col("size") > 0)
    drawn = drawn.withColumns({
        "_rank": F.when(open_, odds / (1 + odds)),  # from 0 to 1, in the order of the odds
        "_long": open_ & (F.col("size") > F.col("source_size") * LONG)})
    drawn = written(drawn.drop("_liking", "_expected"), "mix-draws")
    owed = drawn.groupBy("_source").agg((F.max("target") - F.sum(F.col("_certain") * F.col("size"))).alias("owed"))

    chosen = written(_long_documents(drawn.where("_long")), "mix-long-documents")
    rest = chosen.groupBy("_source").agg(F.sum("words").alias("words"))
    owed = owed.join(rest, "_source", "left").select("_source", (F.col("owed") - F.coalesce("words", F.lit(0))).alias("owed"))
    last = written(_last_places(drawn.where("_rank is not null and not _long"), owed), "mix-last-places")

    result = small_join(drawn, last, "_source", "left")
    result = small_join(result, chosen.select("_source", "_rank", F.lit(True).alias("_chosen")), ["_source", "_rank"], "left")
    taken = F.when(F.col("_long"), F.coalesce("_chosen", F.lit(False))).otherwise(F.coalesce(F.col("_rank") <= F.col("last"), F.lit(False)))
    return result.select("doc_id", "source", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                         (F.col("_certain") + taken.cast("long")).alias("copies"))


def _long_documents(drawn: DataFrame) -> DataFrame:
    """``_source, _rank, words`` of the long documents that are taken once more."""
    units = drawn.groupBy("_source", "_rank").agg(F.sum("size").alias("words"), F.sum(F.col("_chance") * F.col("size")).alias("owed"))
    # Rounded, as the order of a sum must not decide.
    units = units.withColumn("class", F.floor(F.log2("words")))
    kind = Window.partitionBy("_source", "class")
    first = F.row_number().over(kind.orderBy("_rank")) == 1
    units = units.withColumn("owed", F.when(first, F.round(F.sum("owed").over(kind), 3)).otherwise(0.0))
    units = units.groupBy("_source").agg(F.array_sort(F.collect_list(F.struct((-F.col("class")).alias("class"), "_rank", "words", "owed"))).alias("units"))

    def draw(state: Column, unit: Column) -> Column:
        owed = state["owed"] + unit["owed"]
        take = owed >= unit["words"] / 2
        return F.struct((owed - F.when(take, unit["words"]).otherwise(0)).alias("owed"),
                        F.when(take, F.array_append(state["taken"], F.struct(unit["_rank"].alias("_rank"), unit["words"].alias("words")))).otherwise(
                            state["taken"]).alias("taken"))

    none = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<_rank:double,words:bigint>>").alias("taken"))
    return units.select("_source", F.inline(F.aggregate("units", none, draw)["taken"]))


def _last_places(drawn: DataFrame, owed: DataFrame) -> DataFrame:
    """``_source, last``: the last rank that each source takes, so that the words taken come nearest to those owed."""
    step = F.floor(F.col("_rank") * STEPS).alias("step")
    steps = drawn.groupBy("_source", step).agg(F.sum("size").alias("words"), F.max("_rank").alias("top"))
    so_far = F.sum("words").over(Window.partitionBy("_source").orderBy("step"))
    steps = steps.withColumn("before", so_far - F.col("words")).join(owed, "_source")
    whole = steps.where(F.col("before") + F.col("words") <= F.col("owed")).groupBy("_source").agg(F.max("top").alias("last"))
    partly = steps.where((F.col("before") <= F.col("owed")) & (F.col("before") + F.col("words") > F.col("owed")))
    inside = drawn.withColumn("step", step).join(partly.select("_source", "step", "before", "owed"), ["_source", "step"])
    inside = inside.groupBy("_source", "_rank", "before", "owed").agg(F.sum("size").alias("words"))
    reached = F.col("before") + F.sum("words").over(Window.partitionBy("_source").orderBy("_rank")) - F.col("words") / 2
    inside = inside.withColumn("reached", reached).where("reached <= owed").groupBy("_source").agg(F.max("_rank").alias("last"))
    return whole.union(inside).groupBy("_source").agg(F.max("last").alias("last"))
