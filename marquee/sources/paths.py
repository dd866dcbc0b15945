"""File-system checks on the cluster's file system (HDFS, object stores, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(Path, FileSystem) for ``path`` through the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path``; none if it does not exist."""
    p, fs = hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []
