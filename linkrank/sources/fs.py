"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI the cluster understands (HDFS, object stores, local
paths), because Spark itself resolves the file system of a path.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's ``Path``: finding it by name costs milliseconds, which adds up over thousands of files."""
    return jvm.org.apache.hadoop.fs.Path


def fs_and_path(spark: SparkSession, path: str):
    """The file system that ``path`` lies in, and ``path`` as it takes it."""
    hpath = _path_class(spark.sparkContext._jvm)(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def any_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Whether a path below ``folder`` matches the glob ``pattern``; ``folder`` is taken as it is."""
    plain = re.sub(r"([\\{}\[\]*?])", r"\\\1", folder.rstrip("/"))
    fs, hpath = fs_and_path(spark, f"{plain}/{pattern}")
    return bool(fs.globStatus(hpath))


def without_partition_folders(spark: SparkSession, entry: str) -> list[str]:
    """``entry`` (a file, folder or glob), with ``key=value`` subfolders listed one by one.

    Spark takes such folders below an input path for partition columns. As input paths of
    their own they are plain folders.
    """

    def found(pattern: str) -> list:
        fs, hpath = fs_and_path(spark, pattern)
        return list(fs.globStatus(hpath) or [])

    keyed = [s for s in found(f"{entry.rstrip('/')}/*=*") if s.isDirectory()]
    if not keyed:
        return [entry]
    beside = [s for s in [*found(entry), *found(f"{entry.rstrip('/')}/[!._]*")] if s.isFile()]
    below = [p for s in keyed for p in without_partition_folders(spark, s.getPath().toString())]
    return [s.getPath().toString() for s in beside] + below


def remove_own_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created earlier in the same run."""
    fs, hpath = fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session.

    Intermediate tables are written here so that lineage can be cut without
    relying on executor-local storage. On a cluster the folder must be set
    (``spark.checkpoint.dir``) to storage every executor can reach, so it is
    never guessed there. A local-mode session without one, where driver and
    executors share one machine, gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "no checkpoint folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                "to a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder name under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/linkrank-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder name under the checkpoint folder; what was written there goes at the end."""
    path = new_scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        remove_own_tree(spark, path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path`` and read it back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
