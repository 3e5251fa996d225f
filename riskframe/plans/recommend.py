"""Advice jobs: prompt a model with the extreme records, and parse stored responses into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.advice.parsing import decode_documents, extract_advice
from riskframe.generation.models import ModelClient
from riskframe.generation.prompts import build_prompts
from riskframe.generation.service import ModelService
from riskframe.session import materialize
from riskframe.sources import files
from riskframe.sources.record_files import FileFormat, read_curated
from riskframe.sources.responses import (
    TEXT_FIELD,
    ResponseLayout,
    read_responses,
    write_answer,
)
from riskframe.sources.tables import store_table


def run_recommendation(
    spark: SparkSession,
    curated_path: str,
    response_path: str,
    service: ModelService,
    *,
    multiline: bool = False,
    input_format: FileFormat = "csv",
    curated: DataFrame | None = None,
) -> DataFrame:
    """Generate advice from all curated files and overwrite the JSON file at ``response_path``.

    Returns the prompt and its response. The model is called once on the driver, so task retries
    cannot repeat the call. Pass ``curated`` to reuse an existing DataFrame instead of reading the files.
    """
    if curated is None:
        curated = read_curated(spark, curated_path, input_format, multiline)
    prompts = materialize(build_prompts(curated))
    response_text = ModelClient(service.model, service.policy).ask(
        service.model_id, prompts.first()["prompt"]
    )
    write_answer(spark, response_path, response_text)
    return prompts.withColumn(TEXT_FIELD, lit(response_text))


def run_advice_table(
    spark: SparkSession,
    responses_path: str,
    table_path: str,
    layout: ResponseLayout = "files",
) -> DataFrame:
    """Parse all stored responses into a Parquet table of section, role and advice, and return it."""
    files.require_disjoint_paths(spark, responses_path, table_path)
    responses = decode_documents(read_responses(spark, responses_path, layout))
    return store_table(extract_advice(responses, keep=["response_id"]), table_path)
