"""Whole-file binary writes and byte-range reads from tasks, which Spark data sources do not support.

Paths are URIs on any file system supported by Arrow, such as HDFS, S3 or a shared mount.
"""

import hashlib
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return a fully qualified URI that resolves identically on all executors."""
    file_system, location = files.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)
    return str(file_system.makeQualified(location))


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` of files matching a glob, without reading their content."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select("path", "length")


def publish(
    folder: str, suffix: str, chunks: Sequence[bytes], salt: bytes = b""
) -> str:
    """Write a file named by the hash of its content and ``salt``, and return its path.

    Data goes to a temporary file that is renamed once complete. Writes are therefore idempotent
    for retried or speculative tasks, and a partial file never appears under the final name.
    """
    digest = hashlib.blake2b(salt, digest_size=16)
    file_system, root = files.resolve_arrow_path(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            digest.update(chunk)
            stream.write(chunk)
    name = digest.hexdigest() + suffix
    file_system.move(temp_path, f"{root}/{name}")
    return f"{folder}/{name}"


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, location = files.resolve_arrow_path(path)
    return file_system.open_input_file(location)
