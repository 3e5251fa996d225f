"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 * 1024**2
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

ColumnArrays = Sequence[pa.Array | np.ndarray | Sequence]


def annotate(
    df: DataFrame, input_col: str, func: Callable[[pa.Array], ColumnArrays], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col``.

    Only that column is sent to Python. Existing columns with the same names are replaced.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _iter_and_release_memory(batches):
            for row_slice in bounded_slices(values):
                yield _to_record_batch(
                    func(values[row_slice]), arrow_schema
                ).to_struct_array()

    _limit_arrow_batch_size(df.sparkSession)
    return with_struct_fields(
        df, compute_columns(*_valid_utf8_columns(df.select(input_col)))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in a generator because Catalyst would otherwise inline its expression
    into every downstream filter and projection.
    """
    name = unique_column_name(df, "fields")
    exploded = df.withColumn(name, explode(array(struct)))
    return (
        exploded.drop(*exploded.schema[name].dataType.names)
        .select("*", f"{name}.*")
        .drop(name)
    )


def flat_map(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of rows to zero or more rows, sizing slices by the ``sized_by`` column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_and_release_memory(batches):
            for row_slice in bounded_slices(batch[sized_by], slice_bytes):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(*_valid_utf8_columns(df)).mapInArrow(map_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[list[tuple]]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, which takes tuples and yields lists of tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _iter_and_release_memory(batches):
            step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), step):
                yield from zip(
                    *(column.to_pylist() for column in batch.slice(start, step).columns)
                )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in filter(None, func(iter_rows(batches))):
            yield _to_record_batch(list(zip(*rows)), arrow_schema)

    _limit_arrow_batch_size(df.sparkSession)
    return df.select(*_valid_utf8_columns(df)).mapInArrow(map_partition, spark_schema)


def bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or list array into slices, each under ``limit`` excluding its last row.

    Structs are measured by their first field.
    """
    if pa.types.is_struct(values.type):
        values = values.field(0)
    size_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = size_fn(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    boundaries = [0, *starts.tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def chunk_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, each under ``limit`` excluding its last item."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size(item)) >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def share[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a bounded-size model with its class, so executors don't need it installed."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


def row_key() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``."""
    doc_id = col("doc_id").cast("bigint")
    return F.struct(doc_id.alias("first"), xxhash64("text").alias("second"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prepending underscores until it is unique in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_names:
        pass
    return name


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to two slices instead of 64 MiB, unless the session sets a limit.

    Several copies of each batch are held off-heap, where executors have little memory.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(2 * SLICE_BYTES))


def _iter_and_release_memory[T](batches: Iterator[T]) -> Iterator[T]:
    """Yield all batches, then release unused Arrow memory so idle workers don't retain it."""
    yield from batches
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _valid_utf8_columns(df: DataFrame) -> list[Column]:
    """Return all columns, replacing invalid UTF-8 (which Spark allows in strings) with U+FFFD."""
    return [
        make_valid_utf8(name).alias(name) if dtype == "string" else col(name)
        for name, dtype in df.dtypes
    ]


class _PickledByValue:
    def __init__(self, pickled: bytes) -> None:
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _to_record_batch(columns: ColumnArrays, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
