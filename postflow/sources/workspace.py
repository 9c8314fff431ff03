"""Where jobs keep tables, checkpoints and quarantined rows.

Everything a job writes goes below the shared folder named by the session's
`spark.checkpoint.dir`, which on a cluster must be storage every executor
can reach.  Only a local session without that setting gets a temporary
folder of its own, so tests and single-machine runs work unconfigured.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output; set on local sessions when unset."""
    sc = spark.sparkContext
    configured = sc.getConf().get(_CONF) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {_CONF} to a folder on shared storage; jobs keep their tables "
            "and checkpoints there."
        )
    local = tempfile.mkdtemp(prefix="postflow-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`, below the shared folder."""
    return os.path.join(shared_dir(spark), "postflow", f"{job}-{uuid.uuid4().hex[:12]}")


def _located(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_paths(spark: SparkSession, pattern: str) -> dict[str, int]:
    """The files and folders that match a pattern with their times of change, in any storage that Spark can reach."""
    located, files = _located(spark, pattern)
    return {status.getPath().toString(): status.getModificationTime() for status in files.globStatus(located) or []}


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself."""
    located, files = _located(spark, path)
    files.delete(located, True)
