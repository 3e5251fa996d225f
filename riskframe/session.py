"""Spark session setup and storage locations for intermediate data and job results."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files
from riskframe.sources.tables import store_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
RESULTS_SETTING = "spark.riskframe.resultsDir"
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Concurrent writers let a task write a few output partitions without sorting its rows first.
CONCURRENT_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "riskframe", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's default settings, overridden by ``settings``."""
    merged_settings = {**SESSION_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    if is_local_mode(spark) and spark.conf.get(_PARTITIONS_SETTING, None) is None:
        # Streaming shuffle partitions are not coalesced, and each of the default 200 keeps state.
        spark.conf.set(_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism))
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and set it as the checkpoint directory if unset.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary folder, which is deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskframe-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{ensure_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_result_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a result that must outlive the job and its intermediate data.

    The path is under ``spark.riskframe.resultsDir``, by default ``riskframe-results`` in the
    warehouse. On a cluster, a ``file:`` warehouse may be node-local, so the shared folder is used.
    """
    root = spark.conf.get(RESULTS_SETTING, None)
    if not root:
        parent = spark.conf.get("spark.sql.warehouse.dir")
        if parent.startswith("file:") and not is_local_mode(spark):
            parent = ensure_shared_folder(spark)
        root = f"{parent.rstrip('/')}/riskframe-results"
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work folder and delete it on exit."""
    folder = new_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        _remove_work_folder(spark, folder)


class ScratchTables:
    """Context manager for intermediate tables stored as Parquet in the shared folder.

    A stored table truncates the lineage and survives executor loss, so its upstream shuffle files
    are cleaned up immediately. Any remaining scratch tables are deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def store(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        keep_at: str | None = None,
    ) -> DataFrame:
        """Materialize ``df`` and return the stored table.

        If ``keep_at`` is set, overwrite that folder. The caller owns it, so it is not cleaned up.
        """
        if keep_at:
            return _write_table(df, keep_at, partition_by)
        folder = new_work_folder(self._spark, self._purpose)
        self._folders[df] = folder
        table = _write_table(df, folder, partition_by)
        self._folders[table] = self._folders.pop(df)
        return table

    def replace(self, table: DataFrame, df: DataFrame) -> DataFrame:
        """Store ``df``, which may read from ``table``, and then drop ``table``."""
        replacement = self.store(df)
        self.drop(table)
        return replacement

    def result(self, df: DataFrame) -> DataFrame:
        """Store ``df`` and exclude it from cleanup, so the caller can read it after exit."""
        table = self.store(df)
        del self._folders[table]
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables, which must no longer be in use."""
        for table in tables:
            _remove_work_folder(self._spark, self._folders.pop(table))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which is far smaller than a checkpoint for record-level data."""
    return store_table(df, new_work_folder(df.sparkSession, "table"))


def _write_table(df: DataFrame, folder: str, partition_by: Sequence[str]) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with session_settings(
        df.sparkSession, {_SHUFFLE_CLEANUP_SETTING: "true", **CONCURRENT_WRITE_SETTINGS}
    ):
        writer.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _remove_work_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)
