"""Write a corpus as token ids in compact binary blocks, and read it back.

Documents are dealt to files by ranges of ``doc_id`` and sorted in them,
so the files in order hold the documents in ascending order.  Each row of
a file is a segment: a run of whole documents with their ids packed by
``blocks``.  Spark writes the files, so a lost task is simply done again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citelink.llm import blocks, tokens, words
from citelink.llm.frames import small_join

SEGMENT = "file_no int, file_start long, doc_ids array<long>, counts array<long>, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                      segment_chars: int = 4_000_000) -> None:
    """Encode ``docs(doc_id, text)`` into a new folder of token files.

    ``tokenizer`` is the text of a tokenizer file.  ``end_id`` is put after
    each document.  A null text is an empty one.  Equal ``doc_id`` values
    stay apart as documents of their own, ordered by text; nulls come first.
    """

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, start = tokens.encoder(tokenizer), TaskContext.get().partitionId(), 0
        for frame in frames:
            for part in words.batches(frame, segment_chars):
                ids, at = encoder.encode(part["text"].tolist())
                counts = np.diff(at)
                if end_id is not None:
                    ids = np.insert(ids, at[1:], end_id)
                    counts = counts + 1
                doc_ids = [None if pd.isna(i) else int(i) for i in part["doc_id"]]
                yield pd.DataFrame({"file_no": [number], "file_start": [start], "doc_ids": [doc_ids],
                                    "counts": [counts.tolist()], "ids": [blocks.pack(ids)]})
                start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # Packed ids don't get smaller by another compression.
    ordered.mapInPandas(segments, SEGMENT).write.option("compression", "none").parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                data = blocks.unpack(row.ids).tobytes()
                counts = np.asarray(row.counts, dtype=np.int64)
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "file_no": row.file_no, "doc_id": pd.array(list(row.doc_ids), dtype="Int64"),
                    "start": row.file_start + ends - counts, "n_tokens": counts,
                    "ids": [data[4 * (b - n): 4 * b] for b, n in zip(ends.tolist(), counts.tolist())]})

    files = spark.read.schema(SEGMENT).parquet(path)
    # One short row per file, whatever the number of documents.
    sizes = files.select("file_no", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    sizes = sizes.groupBy("file_no").agg(F.sum("n").alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    found = files.mapInPandas(documents, "file_no int, doc_id long, start long, n_tokens long, ids binary")
    return small_join(found, bases, "file_no", "left").select(
        "doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
