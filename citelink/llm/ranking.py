"""The best few answers to each of many questions, within a task and over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Best:
    """The best answers to each question so far: higher scores first, then smaller ids.

    ``least[q]`` is the lowest score that can still count for question ``q``.
    """

    def __init__(self, least: np.ndarray, most: int):
        self.most, self.least = most, least.copy()
        self.question, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, question: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        fine = score >= self.least[question]
        question, score, id_ = (np.concatenate((old, new[fine])) for old, new in (
            (self.question, question), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, question))
        question, score, id_ = question[order], score[order], id_[order]
        place = np.arange(len(question)) - np.searchsorted(question, question)
        keep = place < self.most
        self.question, self.score, self.id = question[keep], score[keep], id_[keep]
        last = place == self.most - 1
        self.least[question[last]] = score[last]


def best_of(answers: DataFrame, question: list[str], score: str, id_: str, most: int) -> DataFrame:
    """``answers`` with their ``rank``, only the ``most`` best of each question: first those of each group of ids, then of all."""
    order = [F.col(score).desc(), F.col(id_)]
    some = Window.partitionBy(*question, F.pmod(F.xxhash64(id_), F.lit(64))).orderBy(*order)
    found = answers.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= most)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*question).orderBy(*order))).where(F.col("rank") <= most)
