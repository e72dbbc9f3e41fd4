"""Where jobs keep their own working files.

Work folders live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), so every executor can read what another wrote and a
lost executor loses nothing. Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    A local-mode session without the setting gets a fresh temporary folder,
    which is then also used as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="hrlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/hrlake/{label}-{run_id()}"
