"""Resolve paths for file system access outside Spark's readers: Hadoop on the driver, Arrow on executors."""

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so it resolves identically on every node."""
    return resolve_hadoop_path(spark, path)[1].toString()


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and the path within it for an absolute or fully qualified path."""
    uri = f"file:{path}" if path.startswith("/") else re.sub(r"^s3[an]:", "s3:", path)
    return FileSystem.from_uri(quote(uri, safe="/:@"))
