"""Input table schemas and I/O. Each table is a ``NAME.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.columns import INPUT_COLUMNS, LANDING_TYPES

_RECORD_TYPES = {**LANDING_TYPES, **dict.fromkeys((*INPUT_COLUMNS, "notes"), "string")}

SCHEMAS = {
    "job_records": ", ".join(
        f"{name} {dtype}" for name, dtype in _RECORD_TYPES.items()
    ),
    "record_fixes": (
        "fix_id bigint, record_id bigint, column_name string, new_value string,"
        " fixed_at timestamp_ntz"
    ),
    "raw_uploads": "object_key string, uploaded_at timestamp_ntz, body string",
    "export_files": "object_key string, written_at timestamp_ntz, body string",
    "taxonomy_edits": "edit_id bigint, job_role string, domain string, valid_from timestamp_ntz",
    "model_requests": (
        "request_id bigint, requested_at timestamp_ntz, model_id string, group_key string,"
        " high_roles array<string>, low_roles array<string>, prompt string"
    ),
    "model_replies": (
        "reply_id bigint, request_id bigint, replied_at timestamp_ntz, status_code int, body string"
    ),
    "recommendation_docs": (
        "response_id bigint, request_id bigint, stored_at timestamp_ntz, body string"
    ),
    "advice_samples": "sample_id bigint, section string, job_role string, advice string",
    "advice_marks": (
        "mark_id bigint, sample_id bigint, reviewer_id bigint, one_role boolean,"
        " gives_reason boolean, gives_action boolean, names_sector boolean"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_bytes_per_trigger: int = 256 * 1024**3,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    # The streaming file source only accepts a single file as a glob pattern, hence the braces.
    pattern = f"{folder}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(pattern)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with ``df`` and return the stored table."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
