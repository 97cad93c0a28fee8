"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in
`spark.checkpoint.dir` (every executor can reach it and it survives the loss
of any one of them). Each run takes a fresh sub-folder, so runs never
overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job `name`."""
    return f"{shared_root(spark)}/chipguard/{name}-{uuid.uuid4().hex[:12]}"
