"""Runs of words in whole texts, as DataFrame expressions.

Words are runs of ASCII letters, digits and all characters beyond ASCII;
case doesn't count.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isdigit() and not c.islower())


def word_array(text: Column) -> Column:
    # Lower-casing never turns a character of a word into one between words, or the other way round.
    inner = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_BETWEEN))
    return F.when(inner != "", F.split(inner, BETWEEN_WORDS)).otherwise(F.array().cast("array<string>"))


def run_hashes(words: Column, k: int) -> Column:
    """A hash of each run of ``k`` consecutive words, in order; none if there are fewer words."""
    last = F.size(words) - k
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, a hash of the text and the words; rows that share both hold equal documents."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), word_array(F.col("text")).alias("words"))


def run_places(docs: DataFrame, k: int) -> DataFrame:
    """``doc_id, text_key, n_words, place, hash``: every run of ``k`` words of ``docs(doc_id, text)``."""
    rows = keyed(docs).select("doc_id", "text_key", F.size("words").alias("n_words"), run_hashes(F.col("words"), k).alias("runs"))
    # Outer, as Spark would else test beforehand whether there are runs, and so make them twice.
    return rows.select("doc_id", "text_key", "n_words", F.posexplode_outer("runs").alias("place", "hash"))
