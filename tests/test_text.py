"""Text forms, tokenizers, stop words and term hashing."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from citelink.functions import text as T
from citelink.functions.stopwords import ENGLISH_STOP_WORDS


def test_stop_word_constant_matches_spark(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_reference_text_prints_doubles(spark):
    df = spark.createDataFrame(
        [(7, 2001, None, "a b"), (9510123000, None, "t", None), (10000000, 1997, None, None)],
        "id BIGINT, y INT, title STRING, authors STRING")
    got = [r[0] for r in df.select(T.reference_text(F.col("id"), F.col("y"), F.col("title"), F.col("authors"))).collect()]
    assert got == ["7.0,2001.0,a b", "9.510123E9,t", "1.0E7,1997.0"]


def test_word_text_skips_nulls(spark):
    df = spark.createDataFrame([(1997, "A\tB  c", None), (None, None, None)], "y INT, t STRING, a STRING")
    got = [r[0] for r in df.select(T.word_text(F.col("y"), F.col("t"), F.col("a"))).collect()]
    assert got == ["1997 A\tB  c", ""]


def test_whitespace_tokens_keep_inner_and_leading_empties(spark):
    df = spark.createDataFrame([("A  b ",), (" a",), ("",), ("   ",)], "s STRING")
    got = [r[0] for r in T.whitespace_tokens(df, "s", "t").select("t").collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], []]


def test_stop_words_keep_order_repeats_and_empties(spark):
    df = spark.createDataFrame([(["The", "the,", "", "b", "b", "of"],)], "t ARRAY<STRING>")
    got = T.remove_stop_words(df, "t", "k").select("k").first()[0]
    assert got == ["the,", "", "b", "b"]


def test_word_terms_split_letters_and_digits(spark):
    df = spark.createDataFrame([("The $N=2$ Théorie, of 1/N", )], "s STRING")
    got = T.word_terms(df, "s", "t").select("t").first()[0]
    assert got == ["n", "2", "théorie", "1", "n"]


def test_hash_buckets_match_hashing_tf(spark):
    df = spark.createDataFrame([(["a", "abcd", "gauge", "a"],)], "t ARRAY<STRING>")
    row = T.hashed_counts(df, "t", "h").select("h.indices", "h.values").first()
    got = dict(zip(row[0], row[1]))
    assert got == {107107: 2.0, 58828: 1.0, 239213: 1.0}
