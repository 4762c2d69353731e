"""Write-once output folders on any Hadoop-compatible file system.

Nothing is ever deleted or overwritten.  Every write goes to a new folder
``<root>/<prefix>=<UTC time>-<random id>``; a folder counts once Spark's
``_SUCCESS`` marker is in it, and readers take the newest complete one.
A rerun therefore supersedes an earlier or partial output without
removing it; old versions can be pruned by whoever owns the storage.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a Spark write into ``path`` has committed."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names after ``<prefix>=`` of the sub-folders of ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{prefix}="):
            out.append(name.split("=", 1)[1])
    return out


def new_version_path(root: str, prefix: str = "run") -> str:
    """A folder under ``root`` that no earlier write used.

    Names start with the UTC time to the nanosecond in fixed width, so their
    string order is their time order; a random suffix keeps them unique.
    """
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 1_000_000_000)) + f".{ns % 1_000_000_000:09d}"
    return f"{root.rstrip('/')}/{prefix}={stamp}-{uuid.uuid4().hex[:12]}"


def latest_complete(spark: SparkSession, root: str, prefix: str = "run", marker: str = "") -> str | None:
    """The newest complete version folder under ``root``, or None.

    ``marker`` names a sub-folder whose commit marks the version complete
    (for versions made of several tables written in order).
    """
    for name in sorted(subfolders(spark, root, prefix), reverse=True):
        path = f"{root.rstrip('/')}/{prefix}={name}"
        if is_complete(spark, f"{path}/{marker}" if marker else path):
            return path
    return None


def latest_output(spark: SparkSession, root: str) -> str:
    """The folder holding the current output of a job written to ``root``."""
    path = latest_complete(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete output under {root}")
    return path
