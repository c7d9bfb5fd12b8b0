"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    What follows starts from the written rows, so a lost executor costs the
    tasks it was running and not the steps that led to them.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_path(spark: SparkSession, purpose: str) -> str:
    """URI of a new path in the shared folder, complete enough for tasks to open."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_run_dir(spark, purpose))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def new_file_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for files that tasks write themselves."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(shared_path(spark, purpose))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()


def new_file_name(suffix: str) -> str:
    """A name no other task or attempt uses; only files that the job's table lists count."""
    return f"{uuid.uuid4().hex}{suffix}"


def open_store(uri: str):
    """File system and path behind a URI, for use inside tasks.

    Arrow opens local and mounted folders, S3 and Google storage, and HDFS where
    its client library is installed.
    """
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)
