"""Path and directory utilities for any Hadoop-compatible file system available to Spark."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths of files and directories matching a glob such as ``in/*/usage_*``."""
    fs, path = resolve_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
    # Fetching one joined string from the JVM is much faster than a Py4J call per path.
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        if paths
        else []
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = resolve_path(spark, location)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory, atomically if the file system supports it."""
    fs, path = resolve_path(spark, source)
    if not fs.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")
