"""Shared scratch space for jobs that must write intermediate tables.

Intermediate tables (staged rows, checkpoints, default outputs of jobs run
without an explicit destination) live under the session's checkpoint folder,
which on a cluster names shared storage every executor can reach. A session in
local mode may leave it unset; the tables then go to a ``_playback_work`` directory
inside its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_NAME = "_playback_work"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode set to a folder under the warehouse when unset.

    On a cluster, a session without one is an error: its executors may share no other folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/{_FALLBACK_NAME}"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to a fresh table in the shared folder and read from there.

    For rows that several later steps read: they are computed once, and lost executors cost no more than a reread.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly under ``path``; none if it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def parent_folder(spark: SparkSession, file_uri: str) -> str:
    """Folder of a file given by its encoded URI, as Spark's file metadata names it."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file_uri)).getParent().toString()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself in the same run (never a caller's path)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
