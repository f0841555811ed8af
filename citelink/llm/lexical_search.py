"""Ranked word search with a K2-treap over the grid of terms and documents.

Each cell of the grid holds a term's impact, the part of a document's
score that it adds.  A quadtree keeps the largest impact of every square
of the grid, and only squares that hold any.  To answer an item, the
squares on the paths to its terms' rows go down together over ranges of
documents: the sum of their maxima bounds the score of every document in
the range.  The most promising ranges go first, down to single documents;
ranges that can't reach the item's best scores any more are left.

Tasks build trees over the documents they read, a bounded number of cells
each, and keep their best documents between trees.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.llm.frames import written
from citelink.llm.ranking import Best, best_of

#: Cells of one tree, and pairs of an item and a term that are searched for at once.
CELLS, ITEM_TERMS = 1_000_000, 500_000
#: Ranges of 2**PAUSE documents are where the search first looks for good documents.
PAUSE = 3
_PIECE = 4_000_000
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def term_counts(text: str | None, known: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """The number of terms of a text, and how often it has each of the ``known`` ones."""
    data = (text or "").encode("utf-8", "replace").translate(_TERM_BYTES)
    n, found, at = 0, Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + _PIECE)
        terms = data[at:end if end >= 0 else len(data)].split(b" ")
        at = end if end >= 0 else len(data)
        n += len(terms) - terms.count(b"")
        found.update(filter(known.__contains__, terms))
    return n, {known[t]: c for t, c in found.items()}


class Treap:
    """Largest impacts of the squares of a grid; ``rows``, ``columns`` and ``impacts`` list its cells, each once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = max(int(max(rows.max(initial=0), columns.max(initial=0))).bit_length(), PAUSE)
        code = np.zeros(len(rows), dtype=np.int64)
        for bit in range(self.height):
            code |= ((rows >> bit & 1) << 2 * bit + 1) | ((columns >> bit & 1) << 2 * bit)
        order = np.argsort(code)
        code, most = code[order], impacts[order]
        self.most, self.children = [most], []  # from single cells up
        for _ in range(self.height):
            above = code >> 2
            first = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1]))) if len(code) else np.empty(0, dtype=np.int64)
            children = np.full((len(first), 4), -1, dtype=np.int32)
            children[np.cumsum(np.bincount(first, minlength=len(code))[: len(code)]) - 1, code & 3] = np.arange(len(code))
            most = np.maximum.reduceat(most, first) if len(first) else most
            code = above[first]
            self.most.append(most)
            self.children.append(children)


class Ranges:
    """Ranges of documents of one size, each for one item, with the squares on the paths to the item's rows."""

    def __init__(self, item, start, bound, owner, square, row):
        self.item, self.start, self.bound = item, start, bound
        self.owner, self.square, self.row = owner, square, row  # of each square: its range, its place on its level, the row it leads to

    def only(self, keep: np.ndarray) -> Ranges:
        number = np.cumsum(keep) - 1
        own = keep[self.owner]
        return Ranges(self.item[keep], self.start[keep], self.bound[keep], number[self.owner[own]], self.square[own], self.row[own])


def _descend(tree: Treap, ranges: Ranges, level: int, to: int, best: Best) -> Ranges:
    """Halve ``ranges`` from ``level`` down to ``to``, without those that can't reach the best scores."""
    while level > to:
        level -= 1
        ranges = ranges.only(ranges.bound >= best.least[ranges.item])
        half = (ranges.row >> level & 1) * 2
        below = np.stack([tree.children[level][ranges.square, half], tree.children[level][ranges.square, half + 1]], axis=1).ravel()
        owner = np.stack([2 * ranges.owner, 2 * ranges.owner + 1], axis=1).ravel()
        there = below >= 0
        owner, square, row = owner[there], below[there], np.repeat(ranges.row, 2)[there]
        n = 2 * len(ranges.item)
        # In doubles: whole numbers are exact up to 2**53, far above any score.
        bound = np.bincount(owner, weights=tree.most[level][square], minlength=n).astype(np.int64)
        start = np.stack([ranges.start, ranges.start + (1 << level)], axis=1).ravel()
        ranges = Ranges(np.repeat(ranges.item, 2), start, bound, owner, square, row)
    return ranges.only(ranges.bound >= best.least[ranges.item])


def search_tree(tree: Treap, doc_ids: np.ndarray, items: np.ndarray, rows: np.ndarray, best: Best) -> None:
    """Add the tree's documents to the ``best`` of each item; ``items`` and ``rows`` pair items with their terms."""
    if not len(tree.most[-1]):
        return
    known, owner = np.unique(items, return_inverse=True)
    for a in range(0, len(known), 64):  # bounds the ranges held at a time
        own = (owner >= a) & (owner < a + 64)
        some = known[a:a + 64]
        top = Ranges(some, np.zeros(len(some), dtype=np.int64), np.full(len(some), np.iinfo(np.int64).max), owner[own] - a,
                     np.zeros(own.sum(), dtype=np.int64), rows[own])
        ranges = _descend(tree, top, tree.height, PAUSE, best)
        order = np.lexsort((-ranges.bound, ranges.item))
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order)) - np.searchsorted(ranges.item[order], ranges.item[order])
        batch = max(best.most >> PAUSE, 1)
        first = 0
        while first <= place.max(initial=-1):  # the best ranges first, then twice as many each time
            found = _descend(tree, ranges.only((place >= first) & (place < first + batch)), PAUSE, 0, best)
            best.add(found.item, found.bound, doc_ids[found.start])
            first, batch = first + batch, 2 * batch


def search(docs: DataFrame, items: DataFrame, best: int = 50) -> DataFrame:
    """The ``best`` documents for each item by the words they share.

    ``docs(doc_id, text)``, ``items(item_id, text)``.  Terms are runs of
    ASCII letters, digits and all characters beyond ASCII; only A-Z count
    as a-z.  Rare terms weigh more, and a term's repeats add less and less,
    more so in long documents.  All scores are whole numbers.  Returns
    ``item_id, rank, doc_id, score`` for scores above 0, equal scores by
    ascending ``doc_id``.  Null texts have no terms; rows with a null id are
    left out as results, but count in the statistics.  Repeated rows of
    ``items`` count once.
    """
    spark = docs.sparkSession
    items = written(items.select("item_id", "text").distinct().withColumn("part", F.xxhash64("item_id", "text")), "search-items")
    # Items are searched for in lots, so that the terms of a lot fit into every task.
    lots = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / (4 * ITEM_TERMS)))
    found = None
    for lot in range(lots):
        part = _search(docs, items.where(F.pmod("part", F.lit(lots)) == lot).toPandas(), best)
        found = part if found is None else found.union(part)
    return found.join(items.select("part", "item_id"), "part").select("item_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, items: pd.DataFrame, most: int) -> DataFrame:
    """``part, rank, doc_id, score`` for a lot of items."""
    texts = [(t or "").encode("utf-8", "replace").translate(_TERM_BYTES).split() for t in items["text"]]
    known = {t: i for i, t in enumerate(sorted({t for text in texts for t in text}))}
    owners = np.repeat(np.arange(len(texts)), [len(set(t)) for t in texts])
    terms = np.array([known[t] for text in texts for t in sorted(set(text))], dtype=np.int64)
    names = items["part"].to_numpy(dtype=np.int64)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [term_counts(t, known) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "n": [n for n, _ in rows],
                                "terms": [np.fromiter(c, np.int32, len(c)) for _, c in rows],
                                "times": [np.fromiter(c.values(), np.int64, len(c)) for _, c in rows]})

    counts = written(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        counted, "doc_id long, n long, terms array<int>, times array<long>"), "term-counts")
    n_docs, length = counts.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(known))
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row for each known term
        having[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having], dtype=np.int64)
    rows = np.empty(len(known), dtype=np.int64)  # terms of like weight lie side by side, so that squares bound them closely
    rows[np.argsort(-weights, kind="stable")] = np.arange(len(known))

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = Best(np.ones(len(names), dtype=np.int64), most)
        for frame in frames:
            size = frame["terms"].str.len().to_numpy()
            lots = np.cumsum(size) // CELLS
            for lot in np.unique(lots):
                own = frame[lots == lot].sort_values("n")  # documents of like length lie side by side
                size = own["terms"].str.len().to_numpy()
                term, times = np.concatenate(own["terms"].to_list()).astype(np.int64), np.concatenate(own["times"].to_list())
                column = np.repeat(np.arange(len(own)), size)
                norm = 50 + 50 * own["n"].to_numpy() * n_docs // length
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[column]))
                search_tree(Treap(rows[term], column, impact), own["doc_id"].to_numpy(dtype=np.int64), owners, rows[terms], top)
        yield pd.DataFrame({"part": names[top.question], "doc_id": top.id, "score": top.score})

    with_terms = counts.where("doc_id is not null and size(terms) > 0")
    found = with_terms.mapInPandas(searched, "part long, doc_id long, score long")
    return best_of(found, ["part"], "score", "doc_id", most)
