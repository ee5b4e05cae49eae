"""Where jobs write, and versioned snapshots.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``), which
a cluster points at shared storage. Only when the session has none (local runs and
tests) is a private folder created and registered; a cluster without one is refused.

A snapshot is a new folder per write, ``{base}/v={n}``, completed by Spark's
``_SUCCESS`` marker; readers take the greatest complete version. A path being read
is never overwritten.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private folder when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="docsignals-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, inside the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none when it does not exist)."""
    fs, jpath, _ = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Complete snapshot versions under ``base``, ascending."""
    fs, jpath, jvm = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name[2:].isdigit() and fs.exists(done):
                versions.append(int(name[2:]))
    return sorted(versions)


def next_version(spark: SparkSession, base: str) -> str:
    """Path of the version after the latest complete one under ``base``."""
    versions = list_versions(spark, base)
    return f"{base.rstrip('/')}/v={(versions[-1] + 1) if versions else 1}"


def write_snapshot(df: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Write ``df`` as the next version under ``base`` and return its path."""
    path = next_version(df.sparkSession, base)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def read_latest(spark: SparkSession, base: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The latest complete snapshot under ``base``; an empty table when there is none."""
    versions = list_versions(spark, base)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(f"{base.rstrip('/')}/v={versions[-1]}")
