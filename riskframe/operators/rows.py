"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OVERALL = "all"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing the columns missing from ``dataset_name``."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"{dataset_name} lacks the columns {', '.join(missing_cols)}")
    return df


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, evaluating them only once.

    Catalyst pushes a plain filter below the projection by inlining the column's expression at
    every reference, so a number would be parsed once per bound and again for the output. Exploding
    a single-element or null array keeps the same rows, stays in whole-stage code generation, and
    still allows column pruning and pushdown of other predicates.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def with_overall(df: DataFrame, group_col: str, output_col: str = "scope") -> DataFrame:
    """Emit each row twice, with ``output_col`` set to its ``group_col`` value and to ``'all'``."""
    return df.withColumn(output_col, explode(array(col(group_col), lit(OVERALL))))


def add_group_placeholders(df: DataFrame, key: str, values: Iterable[str]) -> DataFrame:
    """Add an otherwise null row per value of ``key``, so that reports include empty groups."""
    placeholders = create_local_df(
        df.sparkSession, ([value] for value in values), f"{key} string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows as a local relation, which needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame as a local relation."""
    return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
