"""Small helpers that all text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citelink.session import run_folder

#: A table of at most this many short rows may be sent to every executor (about 16 MB).
BROADCAST_ROWS = 500_000
#: Spark hands rows to Python in batches of up to 64 MB; texts grow several times while they are worked on.
_BATCH, _BATCH_DEFAULT, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8388608b"


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, job: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor never makes
    Spark repeat the work before them.  ``options`` are those of the writer.
    Meanwhile Python workers get smaller batches, unless the session has a size of its own.
    """
    path, conf = run_folder(df.sparkSession, job), df.sparkSession.conf
    default = conf.get(_BATCH, None) == _BATCH_DEFAULT
    if default:
        conf.set(_BATCH, _BATCH_BYTES)
    try:
        df.write.options(**options).parquet(path)
    finally:
        if default:
            conf.unset(_BATCH)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_join(big: DataFrame, small: DataFrame, on, how: str, rows: int | None = None) -> DataFrame:
    """Join wide rows with a narrow table, moving the wide rows only if need be.

    ``small`` must be cheap to read again (a written table).  It is sent to
    the executors when it has at most ``BROADCAST_ROWS`` rows; a longer one
    is joined by a shuffle of both sides.
    """
    rows = small.count() if rows is None else rows
    return big.join(F.broadcast(small) if rows <= BROADCAST_ROWS else small, on, how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in the written table ``ids``."""
    return small_join(docs, ids.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
