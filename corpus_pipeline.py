"""Turn raw documents into packed training sequences.

Every stage takes the table that the one before kept, and returns the
columns of ``documents``; the last one returns the pieces of documents with
their places in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import decontaminate, near_duplicates, packing, quality, repeated_spans, tokens
from citelink.llm.frames import table, without_ids, written

SEQUENCE_LENGTH = 2048


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too odd for their language."""
    return quality.good_documents(docs, table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    changed = repeated_spans.without_repeats(docs, removed="_n_words_removed")
    changed = changed.where("_n_words_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_n_words_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontaminate.contaminated(docs, table(spark, folder, "benchmark"))
    return without_ids(docs, written(leaks.select("doc_id").distinct(), "leaks"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2,048 tokens."""
    pieces = packing.token_pieces(docs, tokens.definition(tokens.default_path()), SEQUENCE_LENGTH, end_id=0)
    placed = packing.best_fit(written(pieces, "pieces"), SEQUENCE_LENGTH)
    return placed.select("sequence_id", "offset", "doc_id", "piece", "start", "length", "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each one's result is written before the next one starts."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
