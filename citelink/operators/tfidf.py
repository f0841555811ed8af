"""TF-IDF over paper records and the text cosine of paper pairs.

Documents are the *distinct* papers records (whole-row equality), one
term vector each.  A term's weight in a document is its count times
``ln((m + 1) / (df + 1))``, where m is the number of documents and df the
number holding the term: Spark ML's IDF formula, without normalisation.

Everything is computed once per distinct record, not once per pair end,
and the per-pair work is two joins plus a sparse dot product.  Every pair
carries its citing paper's terms to the cited paper, so terms are numbered:
a pair carries whole numbers only, and finds the IDF of the terms that both
papers have with the cited one.

Plan shape (papers side, all shuffles keyed on high-cardinality keys):

1. ``paper_documents``: group papers by the whole row (the abstract enters
   as its SHA-256 digest, which keeps the shuffle narrow) and count copies.
2. explode terms and count them per (record, term): the long TF table.
3. document frequency per term (map-side combined aggregate).
4. join TF to IDF on term, split over salts for very common terms.
5. regroup per record into a weight map and its Euclidean norm.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citelink.functions import text as T
from citelink.operators.joins import skew_join
from citelink.operators.numbering import numbered
from citelink.operators.pairs import join_ends
from citelink.session import saved

RECORD_KEY = ["paper_id", "record"]

TermsFn = Callable[[DataFrame], DataFrame]


def word_terms_of_papers(papers: DataFrame) -> DataFrame:
    """Adds ``terms``: the default (word form) terms of each papers row."""
    df = papers.withColumn("__text", T.word_text(F.col("pub_year"), F.col("title"), F.col("authors")))
    return T.word_terms(df, "__text", "terms").drop("__text")


def reference_terms_of_papers(papers: DataFrame) -> DataFrame:
    """Adds ``terms``: the reference form tokens without stop words."""
    df = papers.withColumn(
        "__text",
        T.reference_text(F.col("paper_id"), F.col("pub_year"), F.col("title"), F.col("authors")),
    )
    df = T.whitespace_tokens(df, "__text", "__tokens")
    return T.remove_stop_words(df, "__tokens", "terms").drop("__text", "__tokens")


def paper_documents(papers: DataFrame, terms: TermsFn = word_terms_of_papers) -> DataFrame:
    """One row per distinct papers record.

    Columns: ``paper_id``, ``record`` (a hash of the record's other
    columns, unique among the versions of one paper id), ``copies`` (how
    many identical papers rows it stands for), ``pub_year``, ``title``,
    ``authors`` and ``terms``.
    """
    grouped = papers.groupBy(
        "paper_id", "pub_year", "title", "authors", "journal",
        F.sha2(F.col("abstract"), 256).alias("abstract_sha"),
    ).agg(F.count(F.lit(1)).alias("copies"))
    # Hash functions skip nulls; as JSON, a null title with authors differs from a title without.
    version = F.struct("pub_year", "title", "authors", "journal", "abstract_sha")
    keyed = grouped.withColumn(
        "record", F.xxhash64(F.to_json(version, {"ignoreNullFields": "false"})),
    ).drop("journal", "abstract_sha")
    return terms(keyed)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """Long TF table: ``paper_id, record, term, tf``."""
    return (
        docs.select(*RECORD_KEY, F.explode("terms").alias("term"))
        .groupBy(*RECORD_KEY, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def idf_value(df: Column, m: Column) -> Column:
    return F.ln((m + F.lit(1.0)) / (df + F.lit(1.0)))


def term_idf(docs: DataFrame, tf: DataFrame | None = None) -> DataFrame:
    """``term, df, idf`` over the documents in ``docs``."""
    tf = term_frequencies(docs) if tf is None else tf
    m = docs.select(F.count(F.lit(1))).scalar()
    return (
        tf.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", idf_value(F.col("df"), m))
    )


def weighted(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """Long weights from term counts and an IDF table; terms without an IDF are left out.

    Columns: ``paper_id, record, term, number, tf, idf, weight``.  Terms are numbered in their order.
    """
    terms = saved(numbered(saved(idf.select("term", "idf"), "idf"), "term"), "numbered-idf")
    return skew_join(tf, terms, ["term"]).select(
        *RECORD_KEY, "term", F.col("number").cast("int").alias("number"), "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def tfidf_weights(docs: DataFrame) -> DataFrame:
    """Long weights as ``weighted`` gives them (zeros kept).

    The term counts are written once; the IDF, the hot terms and the weights all read them there.
    """
    tf = saved(term_frequencies(docs), "term-counts")
    return weighted(tf, term_idf(docs, tf))


def packed_terms(number: str, tf: str) -> list[Column]:
    """Aggregates ``terms`` and ``counts`` of a document: its term numbers in order, and how often it has each; null if once."""
    cells = F.array_sort(F.collect_list(F.struct(number, tf)))
    return [cells[number].alias("terms"), F.when(F.max(tf) > 1, cells[tf].cast("array<int>")).alias("counts")]


def weight_vectors(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """One row per document: ``paper_id, record, copies, vec, norm, terms, counts, idf``.

    ``vec`` is ``MAP<STRING, DOUBLE>`` of the non-zero weights and
    ``norm`` its Euclidean length (0.0 for an empty vector).  The same terms
    stand in ``terms`` by number, with their ``counts`` (see ``packed_terms``) and ``idf``.
    """
    weights = tfidf_weights(docs) if weights is None else weights
    per_doc = (
        weights.where(F.col("weight") != 0.0)
        .groupBy(*RECORD_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("vec"), *packed_terms("number", "tf"),
             F.array_sort(F.collect_list(F.struct("number", "idf")))["idf"].alias("idf"))
        .withColumn("norm", length(term_weights()))
    )
    return docs.select(*RECORD_KEY, "copies").join(per_doc, RECORD_KEY, "left").select(
        *RECORD_KEY, "copies",
        F.coalesce(F.col("vec"), F.create_map().cast("map<string,double>")).alias("vec"),
        F.coalesce(F.col("norm"), F.lit(0.0)).alias("norm"),
        F.coalesce("terms", F.array().cast("array<int>")).alias("terms"), "counts",
        F.coalesce("idf", F.array().cast("array<double>")).alias("idf"),
    )


def term_weights() -> Column:
    """The weights of a document's ``terms``."""
    return F.when(F.col("counts").isNull(), F.col("idf")).otherwise(F.zip_with("counts", "idf", lambda n, idf: n * idf))


def length(weights: Column) -> Column:
    """Euclidean length of an array of weights, summed in its order."""
    return F.sqrt(F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w * w))


def sparse_dot(a: Column, b: Column) -> Column:
    """Dot product of two ``MAP<term, weight>`` columns, summed in term
    order, so equal inputs always give bit-identical results."""
    return F.aggregate(
        F.array_sort(F.map_keys(a)),
        F.lit(0.0),
        lambda acc, k: acc + F.coalesce(a[k] * F.try_element_at(b, k), F.lit(0.0)),
    )


def cosine(a: Column, a_norm: Column, b: Column, b_norm: Column) -> Column:
    """Cosine of two weight maps, 0.0 when either is empty, clipped to [0, 1]."""
    return F.when((a_norm == 0.0) | (b_norm == 0.0), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), sparse_dot(a, b) / (a_norm * b_norm)))
    )


def ends_cosine(src_idf: str = "dst_idf", dst_idf: str = "dst_idf", src_norm: str = "src_norm", dst_norm: str = "dst_norm") -> Column:
    """Cosine of both ends of a pair, 0.0 when either has no terms, clipped to [0, 1].

    The ends have ``terms`` and ``counts``.  The IDF that each term of the
    cited paper has for either end stands in the columns ``src_idf`` and ``dst_idf``.  Products are summed in term order, so equal inputs always
    give bit-identical results.
    """
    def count(end: str, term: Column) -> Column:
        return F.when(F.col(f"{end}_counts").isNull(), 1).otherwise(F.get(f"{end}_counts", F.array_position(f"{end}_terms", term) - 1))

    def product(term: Column) -> Column:
        at = F.array_position("dst_terms", term) - 1
        return (count("src", term) * F.get(src_idf, at)) * (count("dst", term) * F.get(dst_idf, at))

    dot = F.aggregate(F.array_intersect("src_terms", "dst_terms"), F.lit(0.0), lambda acc, term: acc + product(term))
    return F.when((F.col(src_norm) == 0.0) | (F.col(dst_norm) == 0.0), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot / (F.col(src_norm) * F.col(dst_norm))))
    )


def pair_cosine(pairs: DataFrame, vectors: DataFrame, keep: list[str] | None = None,
                hot: Sequence[DataFrame] | None = None) -> DataFrame:
    """Text cosine for every pair row whose two papers are known.

    ``vectors`` comes from ``weight_vectors``.  One output row per enriched
    row: a pair row times the records of its source times those of its
    target.  Output columns: ``src_id, dst_id``, the ``keep`` columns and
    ``cosine``.  ``hot`` may pass the hot ids of both ends (``hot_ends``).
    """
    keep = [c for c in pairs.columns if c not in ("src_id", "dst_id")] if keep is None else keep
    cols = ["terms", "counts", "norm"]
    ends = join_ends(pairs.select("src_id", "dst_id", *keep), vectors, cols, node_copies="copies", dst_cols=[*cols, "idf"],
                     result=[ends_cosine().alias("cosine")], hot=hot)
    return ends.select("src_id", "dst_id", *keep, "cosine")
