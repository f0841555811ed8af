"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of word shingles.  In each of several independent
trees a document walks down from the root: every node chooses one or two
of the document's minwise tokens, and the tokens' values name the children.
Similar documents choose alike, so a pair at the target similarity is
expected to share one leaf per tree; unrelated ones part after a few steps.
The depth follows from the number of documents, so leaves stay small
except for true groups of near copies.

Small leaves are compared exhaustively.  In a large leaf every member is
first compared with one other.  Large leaves that this doesn't connect
are merged into crowds where they share members, and each crowd is
compared in blocks that return only what connects their documents, never
the pairs.  Bit sketches rule out most pairs of small leaves, and every
link is confirmed on the full sets.  Pairs that are already connected are
skipped, as they can't change the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.components import components, smallest_linked
from citelink.llm.frames import small_join, without_ids, written
from citelink.llm.words import batches, hashed_words, mix

#: Independent trees; at the target similarity each finds a pair with a chance of about a half.
TREES = 12
#: Similarity of unrelated documents that share only common words; sets the depth.
BACKGROUND = 0.05
#: Leaves of up to so many documents are compared pair by pair at once.
SMALL_LEAF = 16
#: Full sets of up to so many bytes together are sent to every executor; larger ones are joined by shuffles.
BROADCAST_BYTES = 32 << 20
#: A block of a crowd has about so many documents, and so many bytes of full sets, or a single larger one.
BLOCK, BLOCK_BYTES = 1024, 4 << 20
TOKENS = 128
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, leaves array<long>"
_random = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64) << np.uint64(7))
_FLIP, _SPREAD = _random[:TOKENS].astype(np.uint32), _random[TOKENS:].astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct runs of ``size`` words, or of all its words if it has fewer."""
    words = hashed_words(texts)
    out = []
    for a, b in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        own, run = words.hashes[a:b], min(size, b - a)
        runs = np.zeros(max(b - a - run + 1, 0) if run else 0, dtype=np.uint64)
        for i in range(run):
            runs = mix(runs + own[i: len(runs) + i] + np.uint64(run))
        out.append(np.unique(runs))
    return out


def _minwise(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the smallest value under each of ``TOKENS`` hash functions."""
    out = np.full((len(sets), TOKENS), 0xFFFFFFFF, dtype=np.uint32)
    for i, own in enumerate(sets):
        low = own.astype(np.uint32)
        for a in range(0, len(low), 2048):
            np.minimum(out[i], ((low[a:a + 2048, None] ^ _FLIP) * _SPREAD).min(axis=0), out=out[i])
    return out


def _leaves(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the leaf of every path."""
    row = np.repeat(np.arange(len(tokens)), TREES)
    node = np.tile(mix(np.arange(1, TREES + 1, dtype=np.uint64)), len(tokens))
    for _ in range(depth):
        twice = (node >> np.uint64(20)) % np.uint64(4) == 0  # 1.25 children for a target of 0.8
        row, node = np.concatenate([row, row[twice]]), np.concatenate([node, mix(node[twice] + np.uint64(1))])
        token = (node % np.uint64(TOKENS)).astype(np.int64)
        node = mix(node ^ mix(tokens[row, token].astype(np.uint64) + np.uint64(1)))
    return row, node


def sketches(docs: DataFrame, size: int, depth: int) -> DataFrame:
    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in batches(frame):
                sets = shingle_sets(part["text"].tolist(), size)
                tokens = _minwise(sets)
                bits = np.packbits(np.unpackbits(tokens.view(np.uint8).reshape(len(sets), TOKENS, 4)[:, :, :1], axis=2, count=2,
                                                 bitorder="little").reshape(len(sets), -1), axis=1).view(np.int64)
                row, leaf = _leaves(tokens, depth)
                order = np.argsort(row, kind="stable")
                leaf = np.split(leaf[order].view(np.int64), np.cumsum(np.bincount(row, minlength=len(sets)))[:-1])
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").array, "n_shingles": [len(s) for s in sets],
                    "set_a": np.array([s.sum(dtype=np.uint64) for s in sets]).astype(np.uint64).view(np.int64),
                    "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets]).astype(np.uint64).view(np.int64),
                    "bits": list(bits), "leaves": leaf})

    return docs.select("doc_id", "text").mapInPandas(sketch, _SKETCH)


def _alike(a: str, b: str, least: float) -> Column:
    """Whether two sketches allow a similarity of ``least``, with five standard deviations to spare."""
    agree = least + (1 - least) / 4
    most = math.floor(TOKENS * (1 - agree) + 5 * math.sqrt(TOKENS * agree * (1 - agree)))
    return _apart(a, b) <= most


def _apart(a: str, b: str) -> Column:
    """The number of tokens whose two bits differ."""
    def word(i: int) -> Column:
        x = F.col(a)[i].bitwiseXOR(F.col(b)[i])
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    return sum((word(i) for i in range(1, TOKENS // 32)), word(0))


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id, shingles`` for the documents of the written table ``ids(doc_id)``."""
    @F.pandas_udf("binary")
    def full_set(text: pd.Series) -> pd.Series:
        parts = (text.iloc[at:at + 500].tolist() for at in range(0, len(text), 500))
        return pd.Series([own.tobytes() for part in parts for own in shingle_sets(part, size)], dtype=object)

    texts = small_join(docs.select("doc_id", "text"), ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return written(texts.select("doc_id", full_set("text").alias("shingles")), "full-sets")


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, least: float) -> DataFrame:
    """The pairs of a written table ``pairs(a, b)`` whose full sets are similar enough."""
    percent = round(100 * least)

    @F.pandas_udf("long")
    def in_both(one: pd.Series, other: pd.Series) -> pd.Series:
        out = np.zeros(len(one), dtype=np.int64)
        for i, (x, y) in enumerate(zip(one, other)):
            both = np.concatenate([np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)])
            both.sort()
            out[i] = np.count_nonzero(both[1:] == both[:-1])
        return pd.Series(out)

    ends = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    sets = _full_sets(docs, ends, size)
    if (sets.agg(F.sum(F.length("shingles"))).first()[0] or 0) <= BROADCAST_BYTES:
        sets = F.broadcast(sets)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    both = joined.select("a", "b", (F.length("set_a") / 8 + F.length("set_b") / 8).alias("total"), in_both("set_a", "set_b").alias("both"))
    return written(both.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b"), "links")


def overlaps(one: list[np.ndarray], two: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many values each set of ``one`` shares with each set of ``two``."""
    row = np.repeat(np.arange(len(one) + len(two)), [len(s) for s in [*one, *two]])
    values, column = np.unique(np.concatenate([*one, *two]), return_inverse=True)
    first = row < len(one)
    shared = (np.bincount(column[first], minlength=len(values)) > 0) & (np.bincount(column[~first], minlength=len(values)) > 0)
    keep = shared[column]
    row, column = row[keep], (np.cumsum(shared) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(one), len(two)), dtype=np.int64)
    for at in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, (at, at + columns))
        has = np.zeros((len(one) + len(two), columns), dtype=np.float32)
        has[row[a:b], column[a:b] - at] = 1
        out += (has[:len(one)] @ has[len(one):].T).astype(np.int64)
    return out


def _crowd_links(docs: DataFrame, leaves: DataFrame, size: int, least: float) -> DataFrame:
    """``a, b``: enough links to connect what is similar in each leaf of the written table ``leaves(leaf, hub, doc_id, known)``.

    Leaves of one large group share most members, so leaves that lead to the same first document are compared
    as one crowd.  Documents of the group that is ``known`` to be the largest of a crowd aren't compared with each other.
    """
    percent = round(100 * least)
    lowest = leaves.groupBy("doc_id").agg(F.min("hub").alias("lowest"))
    crowds = leaves.join(lowest, "doc_id").groupBy("leaf").agg(F.min("lowest").alias("crowd"))
    members = written(leaves.join(crowds, "leaf").select("crowd", "doc_id", "known").distinct(), "crowds")
    largest = members.groupBy("crowd", "known").agg(F.count(F.lit(1)).alias("n")).groupBy("crowd").agg(
        F.max_by("known", F.struct("n", "known")).alias("largest"))
    sets = members.join(largest, "crowd").join(_full_sets(docs, members.select("doc_id"), size), "doc_id")
    sets = written(sets.select("crowd", "doc_id", "shingles", (F.col("known") == F.col("largest")).cast("int").alias("old")), "crowd-sets")
    blocks = lambda old: F.ceil(F.greatest(F.sum(F.when(F.col("old") == old, 1)) / BLOCK, F.sum(
        F.when(F.col("old") == old, F.length("shingles"))) / BLOCK_BYTES)).cast("int")
    counts = sets.groupBy("crowd").agg(F.coalesce(blocks(0), F.lit(0)).alias("new_blocks"), blocks(1).alias("old_blocks"))
    placed = sets.join(counts.where("new_blocks > 0"), "crowd")
    placed = placed.withColumn("block", F.expr(
        "int(if(old = 1, new_blocks + pmod(xxhash64(doc_id), old_blocks), pmod(xxhash64(doc_id), new_blocks)))"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, new_blocks - 1 + if(old = 1, 0, old_blocks))")))

    def compared(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = int(frame["low"].iat[0]), int(frame["high"].iat[0])
        ids, block = frame["doc_id"].to_numpy(), frame["block"].to_numpy()
        own = [np.frombuffer(s, dtype=np.uint64) for s in frame["shingles"]]
        n = np.array([len(s) for s in own], dtype=np.int64)
        one, two = np.flatnonzero(block == low), np.flatnonzero(block == high)
        if not len(one) or not len(two):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        both = overlaps([own[i] for i in one], [own[i] for i in two])
        i, j = np.nonzero(100 * both >= percent * (n[one][:, None] + n[two] - both))
        group = smallest_linked(ids, one[i], two[j])
        return pd.DataFrame({"a": ids[group != ids], "b": group[group != ids]})

    return written(placed.select("crowd", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "shingles")
                   .groupBy("crowd", "low", "high").applyInPandas(compared, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``least``.

    ``docs(doc_id, text)``; a shingle is ``size`` words.  Returns ``doc_id,
    n_shingles, component_id, kept`` for each row: the smallest ``doc_id``
    that can be reached by links, and whether it is the row's own.  A text
    without words, or a null one, links with nothing.  Rows with a null
    ``doc_id`` are groups of their own, with a null ``component_id``.
    """
    depth = max(1, math.ceil(math.log(max(docs.count(), 2)) / -math.log(BACKGROUND)))
    rows = written(sketches(docs, size, depth), "sketches")
    usable = rows.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one document from here on.
    same = written(usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("first")), "sets")
    links = usable.join(same, ["set_a", "set_b", "n_shingles"]).where("doc_id != first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    firsts = small_join(usable, same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    paths = firsts.select("doc_id", F.explode(F.array_distinct("leaves")).alias("leaf"))
    hubs = paths.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("hub")).where("n > 1")
    shared = written(paths.join(hubs, "leaf"), "shared-leaves")
    small = shared.where(f"n between 3 and {SMALL_LEAF}").groupBy("leaf").agg(F.array_sort(F.collect_list("doc_id")).alias("ids"))
    small = small.select(F.posexplode("ids").alias("i", "b"), "ids").select("b", F.explode(F.slice("ids", 1, F.col("i"))).alias("a"))
    pairs = shared.where("doc_id != hub").select(F.col("doc_id").alias("b"), F.col("hub").alias("a")).union(small).distinct()
    bits = firsts.select("doc_id", "bits")
    side = lambda name: bits.withColumnsRenamed({"doc_id": name, "bits": f"bits_{name}"})
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(_alike("bits_a", "bits_b", least))
    pairs = written(pairs.select("a", "b", _apart("bits_a", "bits_b").alias("apart")), "pairs")

    # Two partners for each document connect nearly all groups: the closest one, and the first one.
    chosen = pairs.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("closest"), F.min("a").alias("first"))
    tried = written(chosen.select("b", F.explode(F.array_distinct(F.array("closest", "first"))).alias("a")).select("a", "b"), "tried")
    found = _confirmed(docs, tried, size, least)
    # Following the smallest partner twice names nearly all members of a group alike.
    up = written(found.groupBy("b").agg(F.min("a").alias("a")), "partners")
    groups = written(up.join(up.toDF("a", "next"), "a", "left").select(
        F.col("b").alias("id"), F.coalesce("next", "a").alias("component")), "groups")

    # All other pairs that could still connect two groups, and large leaves that hold several groups.
    def grouped(df: DataFrame, name: str) -> DataFrame:
        own = groups.withColumnsRenamed({"id": name, "component": f"group_{name}"})
        return df.join(own, name, "left").withColumn(f"group_{name}", F.coalesce(f"group_{name}", name))

    rest = grouped(grouped(pairs.select("a", "b").join(tried, ["a", "b"], "left_anti"), "a"), "b").where("group_a != group_b")
    found = found.union(_confirmed(docs, written(rest.select("a", "b"), "pairs"), size, least))
    large = grouped(shared.where(f"n > {SMALL_LEAF}").select("leaf", "hub", "doc_id"), "doc_id").withColumnRenamed("group_doc_id", "known")
    mixed = large.groupBy("leaf").agg(F.min("known").alias("one"), F.max("known").alias("other")).where("one != other")
    found = found.union(_crowd_links(docs, written(large.join(mixed, "leaf", "left_semi"), "mixed-leaves"), size, least))

    final = written(components(links.union(found)), "components").withColumnRenamed("id", "doc_id")
    groups = small_join(rows.select("doc_id", "n_shingles"), final, "doc_id", "left")
    group = F.coalesce("component", "doc_id")
    return groups.select("doc_id", "n_shingles", group.alias("component_id"),
                         F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` but for all of each group except the smallest ``doc_id``."""
    groups = near_duplicates(docs, size, least)
    return without_ids(docs, written(groups.where("not kept").select("doc_id"), "near-duplicates"))
