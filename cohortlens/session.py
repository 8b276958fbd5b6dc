"""Session helpers: where jobs keep checkpoints and streaming state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``).

    On a cluster it must be set to a folder every executor can reach.  In
    local mode, where it is often unset, a fresh temporary folder is
    created and registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """``output`` if given, else a fresh folder for this run of ``job`` under the checkpoint root."""
    return output.rstrip("/") if output else fresh_run_dir(spark, job)


def drop_own_table(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the calling run wrote itself in a folder of ``fresh_run_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
