"""Where jobs write their stage outputs.

Jobs write every stage as a table in a shared folder so that later stages read
files instead of recomputing lineage, and a lost executor costs at most one
stage.  The folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh temporary folder of its
own, which is then also registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs, taken from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="doclabel-"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/doclabel/{job}-{uuid.uuid4().hex[:12]}"
