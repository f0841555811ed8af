"""Streaming jobs: harvested citations read as an append-only stream.

Every job follows one pattern:

* the source is a file stream over the citations Parquet data, with a
  declared schema; event time is ``harvested_at``;
* what has to be remembered (first-seen times, harvests by day) lies in
  keyed tables, of which a micro-batch rewrites only the buckets it touches;
* results leave through ``foreachBatch`` into an output table that knows
  which micro-batch ids it already holds (``KeyedTable`` or one folder per
  batch id), so a restart from the checkpoint replays a batch without
  counting it twice;
* each run drains what is available (``trigger(availableNow=True)``) and
  stops; running it again continues from the checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citelink.operators import model as ML
from citelink.operators import tfidf
from citelink.operators.joins import skew_join
from citelink.operators.upsert import KeyedTable
from citelink.sources.tables import CITATIONS_SCHEMA

WATERMARK = "30 days"


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a folder as is, a single file as a
    one-file glob (the file source lists folders)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def citation_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CITATIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def drain(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None],
          mode: str = "update") -> None:
    """Run ``stream`` through ``sink`` until the available input is consumed."""
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def write_batch_once(batch: DataFrame, folder: str, epoch: int) -> None:
    """Write one micro-batch's rows to their own folder; a replay overwrites
    the same folder, so every batch lands exactly once."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch={epoch:010d}")


# ---------------------------------------------------------------- first seen

def _keep_first(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src_id", "dst_id").agg(F.min("first_harvested_at").alias("first_harvested_at"))


def first_seen(spark: SparkSession, source: str, out: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct citation edge once, with its first harvest time.

    Each micro-batch upserts the least ``harvested_at`` of its edges into a
    keyed table, so an edge is one row however often it is harvested, and a
    late row with an earlier time lowers that row instead of adding one.  The
    table is all the state there is; the stream itself keeps none.
    """
    table = KeyedTable(spark, f"{out}/edges", ["src_id", "dst_id"])
    edges = citation_stream(spark, source, max_files_per_trigger).where("dst_id is not null")

    def sink(batch: DataFrame, epoch: int) -> None:
        table.merge(f"epoch-{epoch}", _keep_first(batch.withColumnRenamed("harvested_at", "first_harvested_at")), _keep_first)

    drain(edges, f"{out}/checkpoint", sink, "append")
    result = table.read()
    if result is None:
        return spark.createDataFrame([], "src_id BIGINT, dst_id BIGINT, first_harvested_at TIMESTAMP")
    return result.select("src_id", "dst_id", "first_harvested_at")


# ---------------------------------------------------------------- harvest days

DAY_KEY = ["day_start", "src_id", "dst_id"]


def harvest_days(spark: SparkSession, out: str) -> KeyedTable:
    """Harvests of every edge on every UTC day: ``day_start, src_id, dst_id, rows, first, last``, in buckets by day."""
    return KeyedTable(spark, f"{out}/day_edges", DAY_KEY, by=["day_start"])


def utc_day(time: Column) -> Column:
    """The start of the UTC day, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 86_400) * 86_400)


def by_day(citations: DataFrame) -> DataFrame:
    """Rows of ``citations`` in the form of ``harvest_days``."""
    return citations.groupBy(utc_day(F.col("harvested_at")).alias("day_start"), "src_id", "dst_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("harvested_at").alias("first"), F.max("harvested_at").alias("last"))


def _add_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAY_KEY).agg(F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"))


def count_days(days: DataFrame) -> DataFrame:
    """Rows, distinct edges and distinct citing papers of each day."""
    return days.groupBy("day_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("dst_id").alias("edges"), F.count_distinct("src_id").alias("citing_papers"))


def daily_counts(spark: SparkSession, source: str, out: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per UTC day of harvest: rows, distinct edges and distinct citing papers.

    A day is closed once a harvest 30 days after its end has been seen.  The
    micro-batch that closes it writes its final counts to ``out/days``, once.
    The days that are still open are counted when the input is used up, and
    again by later runs.  Late rows count in the day of their own
    ``harvested_at``; rows for a day that is closed already are dropped.
    """
    table, days, marks = harvest_days(spark, out), f"{out}/days", f"{out}/marks"
    schema = "day_start TIMESTAMP, rows BIGINT, edges BIGINT, citing_papers BIGINT"

    def closed_before(epoch: int | None = None):
        """The first day that was still open before ``epoch``."""
        seen = _read_batches(spark, marks, "mark TIMESTAMP")
        if epoch is not None and "batch" in seen.columns:
            seen = seen.where(F.col("batch") < epoch)
        return seen.agg(F.max("mark")).first()[0]

    def sink(batch: DataFrame, epoch: int) -> None:
        old = closed_before(epoch)
        rows = by_day(batch) if old is None else by_day(batch).where(F.col("day_start") >= F.lit(old))
        table.merge(f"epoch-{epoch}", rows, _add_days)
        mark = utc_day(F.max("harvested_at") - F.expr(f"INTERVAL {WATERMARK}"))
        new = batch.agg(F.greatest(F.lit(old).cast("timestamp"), mark)).first()[0]
        if new is not None and (old is None or new > old):
            span = F.col("day_start") < F.lit(new)
            every = table.read()
            closing = every.where(span if old is None else span & (F.col("day_start") >= F.lit(old)))
            write_batch_once(count_days(closing), days, epoch)
        write_batch_once(spark.createDataFrame([(new,)], "mark TIMESTAMP"), marks, epoch)

    drain(citation_stream(spark, source, max_files_per_trigger), f"{out}/checkpoint", sink, "append")
    final = _read_batches(spark, days, schema).select("day_start", "rows", "edges", "citing_papers")
    mark, every = closed_before(), table.read()
    if every is None:
        return final
    return final.union(count_days(every if mark is None else every.where(F.col("day_start") >= F.lit(mark))))


# ---------------------------------------------------------------- bursts

def bursts_of(days: DataFrame, quiet: str = "168 hours") -> DataFrame:
    """Bursts of each cited paper, from rows of ``harvest_days``.

    A harvest more than ``quiet`` (a day at least) after the one before
    starts a new burst.  Gaps can only lie between days, so each paper is put in order by
    one row per day, however often it is cited.
    """
    days = days.where("dst_id is not null")
    own = Window.partitionBy("dst_id").orderBy("day_start")
    spans = days.groupBy("dst_id", "day_start").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = F.coalesce(F.col("first") > F.lag("last").over(own) + F.expr(f"INTERVAL {quiet}"), F.lit(True))
    spans = spans.withColumn("burst", F.when(starts, F.col("first")))
    spans = spans.select("dst_id", "day_start", F.last("burst", ignorenulls=True).over(own).alias("burst_start"))
    rows = skew_join(days, spans, ["dst_id", "day_start"])
    citing = rows.groupBy("dst_id", "burst_start", "src_id").agg(F.max("last").alias("last"), F.sum("rows").alias("rows"))
    return citing.groupBy("dst_id", "burst_start").agg(
        F.max("last").alias("burst_end"), F.sum("rows").cast("long").alias("harvest_rows"), F.count(F.lit(1)).alias("citing_papers"))


def citation_bursts(spark: SparkSession, source: str, out: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Each paper's incoming citations in bursts, written to ``out/bursts``.

    The stream adds every micro-batch to the table of harvest days, which
    doesn't mind late rows.  A late row may so extend a burst or join two.
    The bursts are formed when the input is used up; each run writes them under a new name.
    """
    table = harvest_days(spark, out)
    drain(citation_stream(spark, source, max_files_per_trigger), f"{out}/checkpoint",
          lambda batch, epoch: table.merge(f"epoch-{epoch}", by_day(batch), _add_days), "append")
    days = table.read()
    if days is None:
        return spark.createDataFrame([], "dst_id BIGINT, burst_start TIMESTAMP, burst_end TIMESTAMP, harvest_rows BIGINT, citing_papers BIGINT")
    path = f"{out}/bursts/{table.versions()[-1]}-{uuid.uuid4().hex[:8]}"
    bursts_of(days).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- enrichment

def pair_cosine_stream(spark: SparkSession, source: str, out: str, vectors: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arriving citation with the text cosine of its two papers.

    ``vectors`` are fixed paper weights (``tfidf.weight_vectors``); each
    micro-batch is joined to them with the skew-safe batch plan.  Exact
    copies of a paper count once; distinct versions each give a row.
    """
    rows = f"{out}/rows"
    vectors = vectors.withColumn("copies", F.lit(1))

    def sink(batch: DataFrame, epoch: int) -> None:
        edges = batch.select("src_id", "dst_id", "harvested_at")
        write_batch_once(tfidf.pair_cosine(edges, vectors, keep=["harvested_at"]), rows, epoch)

    drain(citation_stream(spark, source, max_files_per_trigger), f"{out}/checkpoint", sink, "append")
    return _read_batches(spark, rows, "src_id BIGINT, dst_id BIGINT, harvested_at TIMESTAMP, cosine DOUBLE") \
        .drop("batch")


def scoring_stream(spark: SparkSession, source: str, out: str, model_path: str, vectors: DataFrame,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score each arriving citation with a link model loaded once."""
    from pyspark.ml.classification import DecisionTreeClassificationModel

    model = DecisionTreeClassificationModel.load(model_path)
    rows = f"{out}/rows"

    def sink(batch: DataFrame, epoch: int) -> None:
        edges = batch.select("src_id", "dst_id", "harvested_at", F.lit(1.0).alias("label"))
        cos = tfidf.pair_cosine(edges, vectors, keep=["harvested_at", "label"])
        scored = ML.score(model, ML.assemble(cos, ["cosine"]),
                          ["src_id", "dst_id", "harvested_at", "label", "cosine"])
        write_batch_once(scored, rows, epoch)

    drain(citation_stream(spark, source, max_files_per_trigger), f"{out}/checkpoint", sink, "append")
    return _read_batches(
        spark, rows,
        "src_id BIGINT, dst_id BIGINT, harvested_at TIMESTAMP, label DOUBLE, cosine DOUBLE, "
        "prediction DOUBLE, score DOUBLE",
    ).drop("batch")


# ---------------------------------------------------------------- lateness

def late_arrivals(spark: SparkSession, source: str, out: str, delay: str = "1 day",
                  max_files_per_trigger: int | None = None, chunk_rows: int = 10_000) -> DataFrame:
    """Every citation row with the event-time watermark in force when it
    arrived, and ``late`` when its ``harvested_at`` was already below it.

    Rows arrive in the order their files hold them.  The watermark is the
    greatest ``harvested_at`` of all rows before, in this and in earlier
    micro-batches, minus ``delay``; the very first row has none.  A
    micro-batch is cut into chunks of ``chunk_rows`` rows, which are worked on
    side by side; only their maxima are brought into one order.  Per-batch
    maxima are kept in their own small folder per batch id, so a replayed
    batch sees the same watermark.
    """
    rows, marks = f"{out}/rows", f"{out}/marks"
    before = (Window.unboundedPreceding, -1)

    def sink(batch: DataFrame, epoch: int) -> None:
        earlier = _read_batches(spark, marks, "max_time TIMESTAMP").where(
            F.col("batch") < epoch) if exists(spark, marks) else None
        mark = F.lit(None if earlier is None else earlier.select(F.max("max_time")).first()[0]).cast("timestamp")
        batch = batch.withColumn("chunk", F.floor(F.col("place") / chunk_rows))
        chunks = batch.groupBy("file", "chunk").agg(F.max("harvested_at").alias("top"))
        chunks = chunks.select("file", "chunk", F.max("top").over(
            Window.orderBy("file", "chunk").rowsBetween(*before)).alias("chunks_before"))
        inside = Window.partitionBy("file", "chunk").orderBy("place").rowsBetween(*before)
        top = F.greatest(mark, "chunks_before", F.max("harvested_at").over(inside))
        flagged = batch.join(chunks, ["file", "chunk"]).withColumn("watermark", top - F.expr(f"INTERVAL {delay}")).select(
            "src_id", "dst_id", "harvested_at", "watermark",
            F.coalesce(F.col("harvested_at") < F.col("watermark"), F.lit(False)).alias("late"),
        )
        write_batch_once(flagged, rows, epoch)
        write_batch_once(batch.agg(F.max("harvested_at").alias("max_time")), marks, epoch)

    arrivals = citation_stream(spark, source, max_files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    drain(arrivals, f"{out}/checkpoint", sink, "append")
    return _read_batches(
        spark, rows, "src_id BIGINT, dst_id BIGINT, harvested_at TIMESTAMP, watermark TIMESTAMP, late BOOLEAN"
    ).drop("batch")


def exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder or file exists in the file system that its path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All written micro-batches of ``folder`` (an empty table if none)."""
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder)
