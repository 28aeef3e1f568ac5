"""Where jobs put the files they write when the caller names no folder.

Output that must outlive a task (reports, summaries, deduplicated copies,
stream progress, checkpoints) goes below the folder that the cluster names in
``spark.checkpoint.dir``, which every executor can reach. The library reads
that setting, and chooses a machine-local folder only for a single-machine
session that names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    On a single-machine (``local``) session without the setting, every task
    runs on this machine, so a new temporary folder serves and becomes the
    checkpoint folder. Any other session must name one.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not context.getCheckpointDir():
        # Set on the session after the context started: let checkpoint() use it too.
        context.setCheckpointDir(base)
    if not base:
        base = context.getCheckpointDir()
    if not base and context.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="crashlens-")
        context.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that all executors share")
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/crashlens/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files instead of computing ``df`` again, also after
    the loss of an executor, and the optimiser plans them by the files' true
    size. Used between the rounds of an iteration and where several steps
    share one costly intermediate table.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
