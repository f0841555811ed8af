"""Paper texts and token lists, as JVM-side column expressions and ML stages.

Two text forms exist:

* the *word* form (the default): year, title and authors joined by single
  spaces, cut into lower-case runs of Unicode letters and digits;
* the *reference* form: id and year printed as doubles, then title and
  authors, joined by commas and split at every white-space character,
  so punctuation stays attached and neighbouring fields fuse.

Tokenising, stop-word removal and term hashing use Spark ML's own
transformers, so they run in the JVM on whole columns.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms of the word form: maximal runs of Unicode letters and digits.
TERM_SPLIT_PATTERN = "[^\\p{L}\\p{N}]+"

# Width of the hashed term vector, Spark's HashingTF default.
DEFAULT_NUM_FEATURES = 262144


def word_text(pub_year: Column, title: Column, authors: Column) -> Column:
    """Year, title and authors joined by single spaces, nulls skipped."""
    return F.concat_ws(" ", pub_year.cast("string"), title, authors)


def reference_text(paper_id: Column, pub_year: Column, title: Column, authors: Column) -> Column:
    """Id and year printed as doubles ('7.0', '9.510123E9'), then title and
    authors, joined by commas with nulls skipped."""
    return F.concat_ws(
        ",",
        paper_id.cast("double").cast("string"),
        pub_year.cast("double").cast("string"),
        title,
        authors,
    )


def word_terms(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Lower-case letter-and-digit terms of ``text_col`` without stop words."""
    tmp = f"__{out_col}_raw"
    tok = RegexTokenizer(
        inputCol=text_col,
        outputCol=tmp,
        pattern=TERM_SPLIT_PATTERN,
        gaps=True,
        minTokenLength=1,
        toLowercase=True,
    )
    rem = StopWordsRemover(inputCol=tmp, outputCol=out_col)
    return rem.transform(tok.transform(df)).drop(tmp)


def whitespace_tokens(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Lower-case ``text_col`` and split it at every white-space character.

    Leading and inner empty tokens stay, trailing ones go.
    """
    return Tokenizer(inputCol=text_col, outputCol=out_col).transform(df)


def remove_stop_words(df: DataFrame, tokens_col: str, out_col: str, words=None) -> DataFrame:
    """Drop stop words (Spark's English default unless ``words`` is given),
    case-insensitively, keeping order, repeats and empty tokens."""
    rem = StopWordsRemover(inputCol=tokens_col, outputCol=out_col)
    if words is not None:
        rem.setStopWords(list(words))
    return rem.transform(df)


def hashed_counts(df: DataFrame, tokens_col: str, out_col: str,
                  num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Count tokens per hash bucket (MurmurHash3 x86 32-bit, seed 42, UTF-8).

    Adds ``out_col`` as a struct of two arrays, ``indices`` and ``values``,
    taken straight out of the sparse vector HashingTF builds.
    """
    tmp = f"__{out_col}_vec"
    tf = HashingTF(inputCol=tokens_col, outputCol=tmp, numFeatures=num_features)
    return (
        tf.transform(df)
        .withColumn(out_col, F.struct(
            F.unwrap_udt(F.col(tmp)).getField("indices").alias("indices"),
            F.unwrap_udt(F.col(tmp)).getField("values").alias("values"),
        ))
        .drop(tmp)
    )
