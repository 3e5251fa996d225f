"""Deduplicate assessments that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from riskframe.columns import INPUT_COLUMNS


def deduplicate_assessments(raw_df: DataFrame) -> DataFrame:
    """Return the first delivery of each assessment, with its delivery and row counts.

    Rows with the same ``job_id`` are duplicates if all sender-supplied fields match exactly.
    Rows with a null ``job_id`` must also share a ``record_id``. Payloads are compared by SHA-256
    digest to avoid shuffling long notes.
    """
    payload = struct(
        when(isnull("job_id"), col("record_id")).alias("line"),
        col("assessed_at").cast("string").alias("assessed_at"),
        *INPUT_COLUMNS,
        "notes",
    )
    digest = unhex(sha2(to_json(payload), 256))
    return (
        raw_df.groupBy("job_id", "job_role", digest.alias("digest"))
        .agg(
            F.min("record_id").alias("record_id"),
            min_by("batch_id", "record_id").alias("batch_id"),
            count_distinct("record_id").alias("deliveries"),
            count("*").alias("copies"),
        )
        .select("record_id", "batch_id", "job_id", "job_role", "deliveries", "copies")
    )
