"""Streaming jobs over the citations table of a folder.

Each run writes its checkpoint and output tables to the folder ``out`` and
returns the output table once the stream has drained the available input.
Started again with the same ``out``, a job goes on where it stopped; by
default it takes a fresh folder of the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citelink.plans import features, linking
from citelink.session import reliable_checkpoint, run_folder
from citelink.sources import tables
from citelink.streaming import citations as S


def _source(folder: str) -> str:
    return tables.table_path(folder, "citations")


def citation_stream_first_seen(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each distinct citation edge once, with the time it was first harvested."""
    return S.first_seen(spark, _source(folder), out or run_folder(spark, "first-seen"))


def daily_harvest_counts_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per UTC harvest day: rows, distinct edges and distinct citing papers."""
    return S.daily_counts(spark, _source(folder), out or run_folder(spark, "daily-counts"))


def citation_bursts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each paper's incoming citations in bursts separated by a quiet week."""
    return S.citation_bursts(spark, _source(folder), out or run_folder(spark, "bursts"))


def streaming_pair_cosine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each harvested citation with its papers' text cosine, as edges arrive."""
    vectors = reliable_checkpoint(features.default_vectors(tables.papers(spark, folder)))
    return S.pair_cosine_stream(spark, _source(folder), out or run_folder(spark, "pair-cosine"), vectors)


def streaming_citation_scoring(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score each harvested citation with the fitted link model as edges arrive.

    The model is fitted and saved first; a later run with the same ``out`` loads it.
    """
    out = out or run_folder(spark, "citation-scoring")
    vectors, model = f"{out}/paper_vectors", f"{out}/model"
    if not S.exists(spark, f"{model}/metadata/_SUCCESS"):
        fitted, _, tuned = linking.fit_links(tables.pair_labels(spark, folder), tables.papers(spark, folder))
        fitted.write.mode("overwrite").parquet(vectors)
        tuned.model.write().overwrite().save(model)
    return S.scoring_stream(spark, _source(folder), out, model, spark.read.parquet(vectors))


def late_citation_arrivals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every harvested citation flagged when it arrived behind a one-day watermark."""
    return S.late_arrivals(spark, _source(folder), out or run_folder(spark, "late-arrivals"))
