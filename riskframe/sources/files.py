"""Helpers for marker files and small documents, using the same Hadoop file systems as Spark."""

import re
from itertools import permutations
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths overlap, since overwriting one would destroy the other."""
    resolved = (resolve_hadoop_path(spark, path) for path in paths)
    folders = [
        str(file_system.makeQualified(hadoop_path)).rstrip("/")
        for file_system, hadoop_path in resolved
    ]
    for parent, child in permutations(folders, 2):
        if f"{child}/".startswith(f"{parent}/"):
            raise ValueError(
                f"{child} lies in {parent}; the locations must not overlap"
            )


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a UTF-8 file. An empty file is created atomically, which makes it a safe marker."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI, for use in tasks that cannot call Hadoop."""
    # Hadoop prints locations without escaping them, while Arrow expects a percent-encoded URI.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))
