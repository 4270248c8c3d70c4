"""Questions about paths, put to the file system they belong to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str) -> tuple:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    store, where = _file_system(spark, path)
    return store.exists(where)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file and not a folder, in any store that Spark reads."""
    store, where = _file_system(spark, path)
    return store.exists(where) and store.getFileStatus(where).isFile()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has written itself and no longer needs."""
    store, where = _file_system(spark, path)
    store.delete(where, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make an empty folder, so that a stream can watch it before anything is written."""
    store, where = _file_system(spark, path)
    store.mkdirs(where)
