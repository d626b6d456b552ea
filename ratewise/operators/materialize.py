"""Reuse of intermediate results by several branches of one job.

Several operators read one intermediate table from more than one branch (value
counts feed both the bucket offsets and the final lookup, say).  ``keep``
writes such a table once with ``DataFrame.checkpoint`` into the shared folder
named by ``spark.checkpoint.dir``: later branches read the written table, the
plan stops growing with every reuse, and losing an executor never forces a
recomputation from the raw input.  The folder is read from the session; only a
local-mode session without one gets a fresh private folder.  On a cluster
without a checkpoint folder the table is persisted at MEMORY_AND_DISK instead
(recomputed from lineage if an executor is lost).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a local-mode session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ratewise-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    return None


def keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once for reuse by several branches of one job.

    The rows are persisted while the checkpoint is written, so computing them
    and writing them is one pass rather than two; the persisted copy is
    released once the checkpoint files exist.
    """
    if checkpoint_dir(df.sparkSession):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once for several readers, as Parquet beside the checkpoints.

    That takes a fraction of a checkpoint's disk, and readers load only the
    columns they use.  Without a checkpoint folder the rows are kept instead.
    """
    folder = checkpoint_dir(table.sparkSession)
    if not folder:
        return keep(table)
    path = os.path.join(folder, f"{name}-{uuid.uuid4().hex}")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
