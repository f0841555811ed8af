"""Session-level helpers: where jobs keep checkpoints and written tables.

Jobs never pick a machine-local folder on a cluster.  They read the
shared folder the cluster names in ``spark.checkpoint.dir``; only a
``local[...]`` session without that setting gets a fresh temporary
folder, because there every task runs on the same machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext._conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root and "/" in root.rstrip("/"):
            # setCheckpointDir adds one folder per application; keep its parent.
            root = root.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="citelink-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/citelink/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cache
    or a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back, for iterations that observe what they write."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
