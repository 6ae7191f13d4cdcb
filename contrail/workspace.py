"""Where jobs put the tables, checkpoints and quarantines they create.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the session, so any executor and any
restarted driver can reach it. A session that names none is refused: any
folder picked here might be one machine's own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run's table or checkpoint."""
    return f"{checkpoint_root(spark)}/contrail/{label}-{uuid.uuid4().hex}"
