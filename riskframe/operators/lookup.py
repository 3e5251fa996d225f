"""Join a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from riskframe.session import materialize

BROADCAST_BYTES_SETTING = "spark.riskframe.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.riskframe.rowsPerTask"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_DEFAULT_ROWS_PER_TASK = 2_000_000
_MAX_SALTED_KEYS = 100_000

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has few rows per key.

    The lookup is materialized once to measure its size. A small lookup is broadcast to avoid
    shuffling the facts; a large one falls back to a salted shuffle join.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(join_keys), how)
    return salted_join(facts, lookup, join_keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: JoinType = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its row count.

    Counting the keys takes one extra pass. Lookup rows are replicated only for hot keys, and only
    the 100,000 most frequent keys are broadcast; any other key covers under 0.001% of the facts and
    joins unsalted. The salt comes from the input partition id, so it is stable across task retries.
    """
    hot_keys = materialize(
        facts.groupBy(*join_keys)
        .agg(
            ceil(count("*") / rows_per_task(facts.sparkSession))
            .cast("int")
            .alias("_salts")
        )
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    has_null_key = array_contains(array(*(isnull(key) for key in join_keys)), True)
    partition_id = spark_partition_id()
    salted_facts = facts.join(broadcast(hot_keys), list(join_keys), "left").withColumn(
        "_salt", when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    )
    salted_lookup = lookup.join(
        broadcast(hot_keys), list(join_keys), "left"
    ).withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined = salted_facts.drop("_salts").join(
        salted_lookup.drop("_salts"), [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key or group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is within the broadcast threshold.

    Size is measured as the values' text length plus 8 bytes each, rather than taken from a
    compressed size or an estimate.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = octet_length(struct(*df.columns).cast("string")) + 8 * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
