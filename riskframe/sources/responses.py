"""Read and write model responses as JSON documents with the text in ``recommendations``."""

import json
import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from riskframe.operators.rows import create_local_df
from riskframe.sources import files
from riskframe.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

TEXT_FIELD = "recommendations"

ResponseLayout = Literal["files", "lines", "table"]


def read_responses(
    spark: SparkSession, path: str, layout: ResponseLayout = "files"
) -> DataFrame:
    """Read stored responses, unparsed, with the schema of the ``recommendation_docs`` table.

    ``layout`` selects one document per file (pretty-printed or not), per line, or per row of a
    Parquet table. Documents in files get a ``response_id`` hashed from their path and content.
    Recommendations may not have been generated yet, so a missing path only logs a warning.
    """
    schema = SCHEMAS["recommendation_docs"]
    if not files.exists(spark, path):
        logger.warning("No stored recommendations at %s", path)
        return create_local_df(spark, [], schema)
    if layout == "table":
        return spark.read.schema(schema).parquet(path)
    return spark.read.text(
        path, wholetext=layout == "files", recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path", "value").alias("response_id"),
        lit(None).cast("bigint").alias("request_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("stored_at"),
        col("value").alias("body"),
    )


def write_responses(responses: DataFrame, path: str) -> None:
    """Append responses to a folder of JSON Lines files. Non-ASCII characters are not escaped."""
    responses.write.json(path, mode="append")


def write_answer(spark: SparkSession, path: str, text: str) -> None:
    """Write a single response as pretty-printed JSON, overwriting any existing file."""
    files.write_text(
        spark, path, json.dumps({TEXT_FIELD: text}, ensure_ascii=False, indent=2)
    )


def read_answer(spark: SparkSession, path: str) -> str | None:
    """Return the text stored by ``write_answer``, or None if the file is missing or malformed."""
    if not files.is_file(spark, path):
        return None
    try:
        return json.loads(files.read_text(spark, path))[TEXT_FIELD]
    except ValueError:
        return None
