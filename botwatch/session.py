"""Session settings and the shared work folder.

Jobs that write (stores, blacklists, streaming checkpoints) put their files
under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage that survives the loss of an executor.  Only when that
setting is missing, as in a local test session, is a fresh folder made.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a fresh local one only if unset."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="botwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the shared folder.

    Every run gets its own folder, so a run never reads or removes another
    run's files.
    """
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{job}-{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")
