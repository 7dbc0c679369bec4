"""Where jobs keep their tables, checkpoints and run logs.

Everything a job writes goes under one shared folder that every executor can reach:
the folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh
sub-folder, so nothing is ever cleared or overwritten by accident.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private scratch folder (as tests
    do); on a cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="curvekeeper-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_log_path(spark: SparkSession) -> str:
    """The run log that checks append to when they are not part of a refresh."""
    return os.path.join(shared_root(spark), "curvekeeper", "run_log")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return os.path.join(shared_root(spark), "curvekeeper", f"{purpose}-{uuid.uuid4().hex[:12]}")
