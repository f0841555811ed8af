"""Hard negatives for contrastive training, by inner products of embeddings.

An anchor's positives are the rows of its label that score highest.  Its
hard negatives are rows of other labels that score almost as high as a
positive.  Both are exact searches for large inner products:

- Rows lie in buckets of similar length, the longest first.  An anchor
  skips a bucket that is too short for the score it needs.
- In a bucket each coordinate of the unit vectors is a sorted list.  The
  score needed bounds the angle to the anchor, and so the range of values
  on each of the anchor's largest coordinates.  Only rows within all these
  ranges are compared.
- The score needed rises as better rows are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.llm.frames import written
from citelink.llm.ranking import Best, best_of

#: Rows of a bucket, anchors that are compared with one at a time, and anchors that every task gets at once.
BUCKET, BLOCK, LOT = 4096, 256, 65_536
#: How many of an anchor's largest coordinates narrow its candidates.
FOCUS = 3
_LOWEST = np.iinfo(np.int64).min // 4


class Bucket:
    """Rows of similar length with a sorted list of values for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.values = np.take_along_axis(unit, self.order, axis=0)

    def ranges(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor its largest coordinates, and from where to where their lists can hold rows with a score of ``least``."""
        unit = anchors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        # A little room for rounding; candidates are verified exactly.
        cosine = least / np.maximum(lengths * self.longest, 1e-300) - 1e-9
        angle = np.where(least > 0, np.arccos(np.clip(cosine, -1, 1)), np.pi)[:, None]
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        start, end = np.zeros_like(focus), np.zeros_like(focus)
        for f in np.unique(focus):
            at = focus == f
            start[at] = np.searchsorted(self.values[:, f], low[at])
            end[at] = np.searchsorted(self.values[:, f], high[at], side="right")
        end[cosine > 1] = 0
        return focus, start, np.maximum(end, start)

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that reach the anchor's ``least``; maybe others."""
        focus, start, end = self.ranges(anchors, lengths, least)
        fewest = (end - start).min(axis=1)
        # Doubles hold all partial sums exactly below 2**53.
        kind = np.float64 if lengths.max(initial=0) * self.longest < 2 ** 53 else np.int64
        vectors, anchors = self.vectors.astype(kind), anchors.astype(kind)
        every = np.flatnonzero(fewest > len(self.ids) // 8)
        product = vectors @ anchors[every].T
        row, column = np.nonzero(product >= least[every])
        found = [(every[column], row, product[row, column].astype(np.int64))]
        for a in np.flatnonzero((fewest > 0) & (fewest <= len(self.ids) // 8)):
            inside = np.zeros(len(self.ids), dtype=np.int8)
            for f, i, j in zip(focus[a], start[a], end[a]):
                inside[self.order[i:j, f]] += 1
            row = np.flatnonzero(inside == focus.shape[1])
            found.append((np.full(len(row), a), row, (vectors[row] @ anchors[a]).astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found))


def _answers(rows: DataFrame, anchors: pd.DataFrame, questions: pd.DataFrame, same_label: bool, most: int) -> DataFrame:
    """``question, id, score``: rows with the highest scores from ``low`` to ``high`` for each of the ``questions(anchor, low, high)``."""
    ids, labels = anchors["vec_id"].to_numpy(dtype=np.int64), anchors["label"].to_numpy()
    sizes, lengths = anchors["size"].to_numpy(), anchors["length"].to_numpy()
    vectors = {int(n): np.stack(own["vector"].to_list()) for n, own in anchors.groupby("size")}
    place = anchors.groupby("size").cumcount().to_numpy()
    questions = questions.sort_values("anchor", kind="stable").reset_index(drop=True)
    owner, low, high = (questions[c].to_numpy(dtype=np.int64) for c in ("anchor", "low", "high"))
    asking, first, times = np.unique(owner, return_index=True, return_counts=True)

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(low, most)
        for frame in frames:
            for (size, _), own in frame.groupby(["size", np.arange(len(frame)) // BUCKET]):
                bucket = Bucket(own["vec_id"].to_numpy(dtype=np.int64), own["label"].to_numpy(), np.stack(own["vector"].to_list()), own["length"].to_numpy())
                alike = np.flatnonzero(sizes[asking] == size)
                for at in range(0, len(alike), BLOCK):
                    some = alike[at:at + BLOCK]
                    own_anchor = asking[some]
                    needed = np.minimum.reduceat(best.least, first)[some]
                    anchor, row, score = bucket.scores(vectors[int(size)][place[own_anchor]], lengths[own_anchor], needed)
                    fine = (bucket.labels[row] == labels[own_anchor[anchor]]) == same_label
                    fine &= bucket.ids[row] != ids[own_anchor[anchor]]
                    anchor, row, score = some[anchor[fine]], row[fine], score[fine]
                    for nth in range(times[some].max()):  # the nth question of every anchor
                        right = nth < times[anchor]
                        question = np.where(right, first[anchor] + nth, 0)
                        right &= score <= high[question]
                        best.add(question[right], score[right], bucket.ids[row[right]])
        yield pd.DataFrame({"question": best.question, "id": best.id, "score": best.score})

    return best_of(rows.mapInPandas(found, "question long, id long, score long"), ["question"], "score", "id", most), questions


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: float = 0.8,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives the hardest negatives.

    ``vectors(vec_id, embedding, label)``; ``is_anchor`` says which rows are
    anchors.  Components count as whole numbers, ``scale`` times their value
    rounded down, so scores are exact.  Positives are the ``positives`` best
    other rows of the anchor's label.  Negatives are the ``negatives`` best
    rows of other labels that score at most as high as the positive, and at
    least ``least`` (to two places) times as high.  Equal scores go by smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id or label, or a vector that is null,
    empty or has a null or non-finite component, take no part.  Vectors of
    different lengths aren't compared.  Scores must fit into 64 bits.
    """
    spark = vectors.sparkSession
    value = F.transform("embedding", lambda x: x.cast("double"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).select("vec_id", F.col("label").cast("string").alias("label"), "_anchor", value.alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fine)
    rows = rows.select("vec_id", "label", "_anchor", F.size("embedding").alias("size"), F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = written(rows.withColumn("length", length), "vectors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("_anchor")).first()
    longest_first = [F.col("length").desc(), F.col("vec_id")]
    rows = written(rows.repartitionByRange(max(1, math.ceil(n_rows / BUCKET)), *longest_first).sortWithinPartitions(*longest_first), "vectors-by-length")

    lots, mined = max(1, math.ceil(n_anchors / LOT)), None
    for lot in range(lots):
        anchors = rows.where(F.col("_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(lots)) == lot)).toPandas()
        if not len(anchors):
            anchors = anchors.reindex(columns=["vec_id", "label", "size", "length", "vector"])
        asked = pd.DataFrame({"anchor": np.arange(len(anchors)), "low": _LOWEST, "high": -_LOWEST})
        found, asked = _answers(rows, anchors, asked, True, positives)
        found = found.toPandas()  # a few rows for each anchor of the lot
        score = found["score"].to_numpy(dtype=np.int64)
        percent = round(100 * least)
        pairs = pd.DataFrame({"anchor": asked["anchor"].to_numpy()[found["question"]], "low": -(-percent * score // 100), "high": score, "positive": found["id"]})
        found, asked = _answers(rows, anchors, pairs[score >= 0], False, negatives)
        names = pd.DataFrame({"question": np.arange(len(asked)), "anchor_id": anchors["vec_id"].to_numpy(dtype=np.int64)[asked["anchor"]],
                              "positive_id": asked["positive"].astype("int64"), "positive_score": asked["high"].astype("int64")})
        names = spark.createDataFrame(names, "question long, anchor_id long, positive_id long, positive_score long")
        part = found.join(names, "question").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                                    F.col("score").alias("negative_score"))
        part = written(part, "hard-negatives")
        mined = part if mined is None else mined.union(part)
    return mined
