"""Pack token sequences into training sequences of a fixed length (best fit).

Pieces of equal length can stand for each other, and so can sequences with
equal room left.  Matching therefore works on classes: for every length,
its number of pieces, and for every room, its ranges of sequences.  There
are at most ``capacity`` lengths, however large the corpus, while all work
on single pieces stays distributed:

1. count the pieces of each length, in each part of the input
2. from the longest length to the shortest, sweep the sorted rooms for the
   smallest one that fits, give its sequences to pieces by rank, update
   the rooms, and repeat until the length is placed; open new sequences
   only when no room fits
3. every piece finds its place from its length and its rank in it
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm import tokens, words
from citelink.llm.frames import small_join, written

PIECES = "doc_id long, piece int, start long, length long, part int, nth long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int | None = None) -> DataFrame:
    """Encode ``docs(doc_id, text)`` and cut only longer documents, into pieces of ``capacity`` ids.

    ``start`` is the piece's place in its document; ``ids`` are
    little-endian unsigned 32-bit integers.  ``part`` and ``nth`` number the
    pieces of each length in each task, for ``best_fit``.  A null text is an
    empty one.  Without ``end_id`` an empty document has no piece.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = tokens.encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for frame in frames:
            for some in words.batches(frame):
                ids, at = encoder.encode(some["text"].tolist())
                if end_id is not None:
                    ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
                counts = np.diff(at)
                pieces = -(-counts // capacity)
                doc = np.repeat(np.arange(len(counts)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(counts[doc] - start, capacity)
                nth = pd.Series(length).groupby(length).cumcount().to_numpy() + seen[length]
                seen += np.bincount(length, minlength=capacity + 1)
                data, first = ids.astype("<u4").tobytes(), (at[doc] + start) * 4
                yield pd.DataFrame({
                    "doc_id": some["doc_id"].astype("Int64").array[doc], "piece": piece, "start": start,
                    "length": length, "part": part, "nth": nth,
                    "ids": [data[a:b] for a, b in zip(first.tolist(), (first + 4 * length).tolist())]})
        del encoder
        tokens.forget()

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit for ``counts[length]`` pieces of each length, longest first.

    Returns runs of pieces as rows ``length, first rank, pieces in each
    sequence, first sequence, offset``, sorted by length and rank.
    """
    runs, opened = [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: ranges (first sequence, number)
    order: list[int] = []  # the rooms that have sequences, sorted

    def free(room: int, first: int, number: int) -> None:
        if room and number:
            if not rooms[room]:
                bisect.insort(order, room)
            rooms[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                room = order[at]
                first, number = rooms[room].pop()
                if not rooms[room]:
                    del order[at]
            else:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            each = room // length
            full = min(number, left // each)
            if full:
                runs.append((length, rank, each, first, capacity - room))
                free(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < number:
                runs.append((length, rank, left, first + full, capacity - room))
                free(room - left * length, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            free(room, first + full, number - full)
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of pieces.

    ``pieces`` has ``length`` (1 to ``capacity``), ``part`` and ``nth`` as
    ``token_pieces`` gives them, and any other columns.
    """
    spark = pieces.sparkSession
    here = written(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    totals = {r["length"]: r["n"] for r in here.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows
    runs = spark.sparkContext.broadcast(plan(totals, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = here.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        table = runs.value
        high = np.int64(1) << 48  # more than the pieces of any length
        at = np.searchsorted(table[:, 0] * high + table[:, 1], length.to_numpy() * high + rank.to_numpy(), side="right") - 1
        run, nth = table[at], rank.to_numpy() - table[at, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2],
                             "offset": run[:, 4] + nth % run[:, 2] * length.to_numpy()})

    rows = small_join(pieces, bases, ["part", "length"], "left", here.count())
    placed = rows.withColumn("_place", place("length", F.col("nth") + F.col("base")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The packed training sequences: ``sequence_id, ids``, pieces in order of their offsets."""
    parts = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda a, part: F.concat(a, part["ids"]))
    return parts.select("sequence_id", ids.alias("ids"))
