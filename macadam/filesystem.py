"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def create_new_directory(spark: SparkSession, path: str) -> None:
    """Create a directory, raising ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def is_within_directory(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` is ``directory`` or is nested under it, comparing fully qualified paths."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = get_hadoop_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(directory))


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
