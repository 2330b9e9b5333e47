"""Hadoop FileSystem helpers for managing marker files on local disk, HDFS or an object store."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, path = resolve_path(spark, location)
    fs.create(path).close()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a regular file."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under `folder`."""
    fs, path = resolve_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_names_with_prefix(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names in `folder` that start with `prefix`. Return an empty list if `folder` does not exist."""
    fs, pattern = resolve_path(spark, f"{folder}/{prefix}*")
    return [status.getPath().getName() for status in fs.globStatus(pattern) or []]
