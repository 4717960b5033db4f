"""Where jobs keep checkpoints and intermediate tables.

Everything goes under the shared folder named by ``spark.checkpoint.dir``, which a cluster
sets for all its jobs. Only a local-mode session without that setting gets a fresh folder of
its own under the system temp directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one for local sessions that lack it."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getConf().get(_CONF, None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{_CONF} must name a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="run-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CONF, root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/sessionflow/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whichever file system the path names."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def finished_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The tables in ``path`` whose names start with ``prefix`` and whose writing has ended."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{prefix}*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().toString() for status in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the calling job wrote itself in this run."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).delete(location, True)


def local_path(path: str) -> str:
    """A ``file:`` URI or plain path as a local file system path."""
    return path[len("file:") :] if path.startswith("file:") else path
