"""The operators applied to whole tables of a folder, with production settings.

Each job is a function ``(spark, folder) -> DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.llm import (decontaminate, lexical_search, licenses, main_text, mixing, near_duplicates, near_vectors, packing, quality, repeated_spans,
                          token_counts, token_files, tokens)
from citelink.llm.frames import table, written
from citelink.session import run_folder

SEQUENCE_LENGTH = 2048


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens, packed by best fit."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokens.definition(tokens.default_path()),
                                  SEQUENCE_LENGTH, end_id=0)
    pieces = written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    placed = packing.best_fit(pieces, SEQUENCE_LENGTH)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: each one's place, length and checksum."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokens.definition(tokens.default_path()), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it stands."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and labels of every document."""
    return licenses.scan(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), size=2)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.93."""
    return near_vectors.near_vectors(table(spark, folder, "embeddings"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document, or the same one before, has already."""
    return repeated_spans.without_repeats(table(spark, folder, "documents"), removed="n_words_removed")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is good enough for its language."""
    return quality.judged(table(spark, folder, "documents"), table(spark, folder, "labels"))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of word pieces of every document by greedy longest match."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokens.definition(tokens.default_path()))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document, with sources weighing 3, 1 and 2 in turn.

    Documents judged good are likelier to be taken than others of their source, bad or toxic ones less likely.
    """
    docs = table(spark, folder, "documents")
    docs = written(docs.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")), "document-sizes")
    fine = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    judged = table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.when(fine, 1.25).otherwise(0.5)).alias("preference"))
    mixed = mixing.mix(docs.join(judged, "doc_id", "left"), mixing.repeated_weights(docs, (3, 1, 2)), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), best=50)
