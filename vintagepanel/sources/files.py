"""Small file-system queries through Hadoop's FileSystem API.

Paths may live on any Hadoop-supported store (local, HDFS, object stores),
so listing goes through the JVM's FileSystem rather than Python's ``os``.
Nothing here deletes or moves anything.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def modified(spark: SparkSession, path: str) -> int | None:
    """When ``path`` was last written, in milliseconds since 1970; None if absent."""
    fs, hpath = _fs(spark, path)
    return int(fs.getFileStatus(hpath).getModificationTime()) if fs.exists(hpath) else None


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
