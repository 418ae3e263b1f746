"""Session-level settings the jobs rely on.

Jobs that persist intermediate state (streams, rewritten tables, cut lineage)
write under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tradeloom", f"{name}-{uuid.uuid4().hex[:12]}")
