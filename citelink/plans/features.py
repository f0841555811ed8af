"""Feature jobs: enriched pairs, paper texts, terms, TF-IDF and pair cosine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelink.functions import text as T
from citelink.operators import pairs as P
from citelink.operators import tfidf
from citelink.session import saved
from citelink.sources import tables

ENRICHED_COLS = [
    "label", "src_id", "src_pub_year", "src_title", "src_authors",
    "dst_id", "dst_pub_year", "dst_title", "dst_authors",
]


# ---------------------------------------------------------------- DataFrame level

def enriched_pairs_of(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    return P.enrich_pairs(pairs.select("src_id", "dst_id", "label"), papers).select(*ENRICHED_COLS)


def filled_enriched_pairs_of(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    return P.fill_missing_labels(enriched_pairs_of(pairs, papers))


def default_vectors(papers: DataFrame) -> DataFrame:
    """Word-form TF-IDF vectors of the distinct papers records."""
    return tfidf.weight_vectors(saved(tfidf.paper_documents(papers), "documents"))


def labeled_cosine_of(pairs: DataFrame, papers: DataFrame, vectors: DataFrame | None = None,
                      hot: Sequence[DataFrame] | None = None) -> DataFrame:
    """``src_id, dst_id, label, cosine`` for every enriched pair row, label filled; ``hot`` as in ``join_ends``."""
    vectors = default_vectors(papers) if vectors is None else vectors
    filled = P.fill_missing_labels(pairs.select("src_id", "dst_id", "label"))
    return tfidf.pair_cosine(filled, vectors, keep=["label"], hot=hot).select("src_id", "dst_id", "label", "cosine")


def true_edge_cosine_of(edges: DataFrame, papers: DataFrame, vectors: DataFrame | None = None,
                        keep: list[str] | None = None) -> DataFrame:
    """True edges labelled 1.0 with their text cosine, one row per enriched edge row."""
    vectors = default_vectors(papers) if vectors is None else vectors
    keep = [] if keep is None else keep
    labelled = edges.select("src_id", "dst_id", *keep, F.lit(1.0).alias("label"))
    return tfidf.pair_cosine(labelled, vectors, keep=["label", *keep])


# ---------------------------------------------------------------- jobs

def filled_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs with null and NaN labels read as negatives."""
    return P.fill_missing_labels(tables.pair_labels(spark, folder))


def labeled_true_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every harvested citation as a positive labelled pair."""
    return P.label_edges(tables.citations(spark, folder))


def enriched_training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pairs with year, title and authors of both papers."""
    return enriched_pairs_of(tables.pair_labels(spark, folder), tables.papers(spark, folder))


def enriched_true_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Harvested citations, labelled 1.0, with both papers' year, title and authors."""
    edges = tables.citations(spark, folder).withColumn("label", F.lit(1.0))
    out = P.enrich_pairs(edges.select("src_id", "dst_id", "label", "harvested_at"),
                         tables.papers(spark, folder))
    return out.select(*ENRICHED_COLS, "harvested_at")


def distinct_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched, label-filled training pairs without whole-row repeats."""
    return P.distinct_enriched_pairs(tables.pair_labels(spark, folder), tables.papers(spark, folder),
                                     P.NODE_ATTRS).select(*ENRICHED_COLS)


def preview_enriched_pairs(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` enriched training pairs in a repeatable order.

    Spark sorts NaN above every other double, so ``asc_nulls_first`` puts
    nulls first and NaN last, as the preview wants.
    """
    df = enriched_training_pairs(spark, folder)
    order = [F.col("src_id").asc_nulls_first(), F.col("dst_id").asc_nulls_first(),
             F.col("label").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in
        ["src_pub_year", "src_title", "src_authors", "dst_pub_year", "dst_title", "dst_authors"]
    ]
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *ENRICHED_COLS)


def paper_text_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each papers row's comparison text: year, title and authors joined by spaces."""
    p = tables.papers(spark, folder)
    return p.select("paper_id", T.word_text(F.col("pub_year"), F.col("title"), F.col("authors")).alias("text"))


def paper_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each papers row's lower-case letter-and-digit terms without stop words."""
    return tfidf.word_terms_of_papers(tables.papers(spark, folder)).select("paper_id", "terms")


def term_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of every term over the distinct papers records."""
    docs = tfidf.paper_documents(tables.papers(spark, folder))
    return tfidf.term_idf(docs).select("term", "df", "idf")


def paper_tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form TF-IDF weights per distinct papers record and term."""
    docs = tfidf.paper_documents(tables.papers(spark, folder))
    return tfidf.tfidf_weights(docs).select("paper_id", "term", "tf", "weight")


def labeled_pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF text cosine of every labelled pair whose papers are known."""
    return labeled_cosine_of(tables.pair_labels(spark, folder), tables.papers(spark, folder))


def paper_text_reference_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each papers row's text in the reference form: id and year as doubles,
    title and authors, joined by commas."""
    p = tables.papers(spark, folder)
    return p.select("paper_id", T.reference_text(F.col("paper_id"), F.col("pub_year"),
                                                 F.col("title"), F.col("authors")).alias("text"))


def whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Reference-form text lower-cased and split at each white-space character."""
    df = paper_text_reference_form(spark, folder)
    return T.whitespace_tokens(df, "text", "tokens").select("paper_id", "tokens")


def whitespace_tokens_without_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Reference-form tokens with the default English stop words removed."""
    df = whitespace_tokens(spark, folder)
    return T.remove_stop_words(df, "tokens", "kept").select("paper_id", F.col("kept").alias("tokens"))


def reference_text_pair_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Pair cosine over reference-form tokens, one IDF over the papers records."""
    papers, pairs = tables.papers(spark, folder), tables.pair_labels(spark, folder)
    docs = tfidf.paper_documents(papers, tfidf.reference_terms_of_papers).select(*tfidf.RECORD_KEY, "copies", "terms")
    vectors = saved(tfidf.weight_vectors(saved(docs, "documents")).drop("vec"), "vectors")
    return labeled_cosine_of(pairs, papers, vectors, hot=P.hot_ends(pairs))


def assembled_reference_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per training pair: citing id, cited id and pair cosine as three doubles."""
    df = labeled_pair_cosine(spark, folder)
    return df.select(
        "src_id", "dst_id", "label",
        F.array(F.col("src_id").cast("double"), F.col("dst_id").cast("double"), F.col("cosine")).alias("features"),
    )
