"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if ``directory`` is missing."""
    fs, hadoop_path = get_filesystem_and_path(spark, f"{directory}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in fs.globStatus(hadoop_path) or []
    )


@contextmanager
def publish(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``target`` if the block succeeds.

    Readers never see partial output, provided the file system renames directories atomically.
    An existing target is never overwritten.
    """
    fs, hadoop_path = get_filesystem_and_path(spark, target)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{target} already exists")
    staging = f"{hadoop_path.getParent().toString() or '.'}/_staging-{uuid4().hex}"
    yield staging
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, staging)[1], hadoop_path
    ):
        raise OSError(f"could not publish {staging} as {target}")
