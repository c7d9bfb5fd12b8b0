"""Versioned table folders: atomic replacement without deleting anything.

A logical table at ``target`` is a set of version folders
``target/_versions/v=<epoch ms>-<random>``.  A version is committed when Spark's job
commit has written its ``_SUCCESS`` marker; readers only ever see the newest
committed version, so a reader never sees a mix of two runs and a run that
stops half-way leaves nothing visible.  Spark passes over names with a leading
underscore, so a plain read of the target stops with an error instead of mixing runs.  Re-running a load simply commits a
newer version with the same rows.

File-system calls go through Hadoop's FileSystem API of the active session,
so the same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
VERSIONS = "_versions"
VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getLen()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{SUCCESS}")


def new_version_path(target: str) -> str:
    return f"{target.rstrip('/')}/{VERSIONS}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, target: str) -> list[str]:
    t = f"{target.rstrip('/')}/{VERSIONS}"
    return [f"{t}/{d}" for d in list_dirs(spark, t) if d.startswith(VERSION_PREFIX) and is_committed(spark, f"{t}/{d}")]


def current_version(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest committed version of ``target``, or None."""
    v = committed_versions(spark, target)
    return v[-1] if v else None


def write_version(df: DataFrame, target: str, fmt: str = "parquet", partition_by: str | None = None, **options: str) -> str:
    """Write ``df`` as a new version of ``target`` and return its folder.

    The write goes to a fresh folder (error if it exists), so no earlier
    version is touched; the version becomes current when its commit marker
    appears.
    """
    path = new_version_path(target)
    w = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
    return path


def read_current(spark: SparkSession, target: str, fmt: str = "parquet", schema=None, **options: str) -> DataFrame:
    """The newest committed version of ``target``."""
    path = current_version(spark, target)
    if path is None:
        raise FileNotFoundError(f"no committed version under {target}")
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path)


def computed_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` written below ``path`` and read back, for results that several later steps share."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, path))
