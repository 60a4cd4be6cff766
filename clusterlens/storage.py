"""The folder that the Spark driver and all executors share, for tables written on the way to a result."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``; None if it has none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, ready for ``DataFrame.checkpoint``.

    A local session without one gets a temporary folder. On a cluster only one
    machine would see that, so there a session without ``spark.checkpoint.dir``
    is an error.
    """
    context = spark.sparkContext
    root = checkpoint_root(spark)
    if root is None:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clusterlens-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root
