"""Folder operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def name_of(path: str) -> str:
    """Return the basename of a path."""
    return path.rpartition("/")[2]


def parent_of(path: str) -> str:
    """Return the parent folder of a path."""
    return path.rpartition("/")[0]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to ``target``, which must not exist."""
    fs, target_path = resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a file containing one line of ASCII text."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(line, "ascii"))
    finally:
        stream.close()


def read_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a file, as written by ``write_line``."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readLine()
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent``. Only the new folder is deleted on application exit."""
    path = f"{parent}/siltflow-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
