"""Predefined generation jobs over the tables in the data directory ``sf_dir``.

Results are written to ``output``, a new directory by default. Pass the same path to resume a job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from riskframe.curation.records import load_curated_records
from riskframe.generation import replies, upkeep
from riskframe.generation.batch import answer_prompts
from riskframe.generation.prompts import (
    AUDIENCE_COLUMNS,
    INSTRUCTIONS,
    build_prompts,
    select_prompt_inputs,
)
from riskframe.generation.service import ModelService, load_hosted_service
from riskframe.generation.stand_in import (
    HOSTED_STUB_SERVICE,
    LOGGED_PROMPT_STUB_SERVICE,
)
from riskframe.operators.lookup import lookup_join
from riskframe.session import ScratchTables, materialize, new_result_folder
from riskframe.sources.responses import TEXT_FIELD
from riskframe.sources.store import TableStore
from riskframe.sources.tables import read_table

# The first of the two advice refreshes only includes records received before this date.
FIRST_REFRESH = date(2025, 12, 1)


def build_group_prompts(
    spark: SparkSession, sf_dir: str, *, instructions: str = INSTRUCTIONS
) -> DataFrame:
    """Build one advice prompt per domain and industry from that group's extreme records."""
    with ScratchTables(spark, "prompts") as scratch:
        inputs = scratch.store(
            select_prompt_inputs(load_curated_records(spark, sf_dir), AUDIENCE_COLUMNS)
        )
        counts = inputs.groupBy(AUDIENCE_COLUMNS).agg(count("*").alias("row_count"))
        return materialize(
            counts.join(
                build_prompts(inputs, AUDIENCE_COLUMNS, instructions), AUDIENCE_COLUMNS
            )
        )


def generate_with_hosted_model(
    spark: SparkSession,
    sf_dir: str,
    *,
    service: ModelService | None = None,
    output: str | None = None,
) -> DataFrame:
    """Generate and store advice for every domain and industry, within the model's rate limits.

    ``service`` defaults to the one in the session config, which fails if no model is configured.
    """
    service = service or load_hosted_service(spark)
    prompts = build_prompts(
        load_curated_records(spark, sf_dir), AUDIENCE_COLUMNS
    ).select(*AUDIENCE_COLUMNS, lit(service.model_id).alias("model_id"), "prompt")
    path = output or new_result_folder(spark, "answers")
    answers = answer_prompts(prompts, service.model, path, service.policy)
    return answers.select(*AUDIENCE_COLUMNS, "model_id", TEXT_FIELD)


def dry_run_generation(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run ``generate_with_hosted_model`` against an offline stub that returns placeholder advice."""
    return generate_with_hosted_model(
        spark, sf_dir, service=HOSTED_STUB_SERVICE, output=output
    )


def refresh_stale_advice(
    spark: SparkSession,
    sf_dir: str,
    *,
    service: ModelService = HOSTED_STUB_SERVICE,
    cutoff: date = FIRST_REFRESH,
    output: str | None = None,
) -> DataFrame:
    """Store advice per group as of ``cutoff``, then regenerate any made stale by later records."""
    store = TableStore(spark, output or new_result_folder(spark, "group-advice"))
    curated = load_curated_records(spark, sf_dir)
    for run_id, records in enumerate(
        [curated.where(col("received_at") < cutoff), curated]
    ):
        upkeep.refresh_advice(store, records, service, run_id)
    return upkeep.read_stored_advice(store.tables())


def answer_pending_requests(
    spark: SparkSession,
    sf_dir: str,
    *,
    service: ModelService = LOGGED_PROMPT_STUB_SERVICE,
    output: str | None = None,
) -> DataFrame:
    """Answer pending logged requests. Duplicates share one call, identified by ``sent_as``."""
    log_tables = ("model_requests", "model_replies", "recommendation_docs")
    pending = replies.find_pending_requests(
        *(read_table(spark, sf_dir, name) for name in log_tables)
    )
    path = output or new_result_folder(spark, "answers")
    answers = answer_prompts(pending, service.model, path, service.policy)
    canonical_ids = answers.groupBy("call_key").agg(
        F.min("request_id").alias("sent_as")
    )
    joined = lookup_join(answers, canonical_ids, ["call_key"])
    return joined.select("request_id", "model_id", "sent_as", TEXT_FIELD)


def extract_model_replies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each raw reply into its outcome, text, stop reason and token counts."""
    decoded = replies.decode_replies(read_table(spark, sf_dir, "model_replies"))
    text = col("text").alias(TEXT_FIELD)
    return decoded.select(
        "reply_id", "request_id", "outcome", text, "stop_reason", *replies.TOKEN_COUNTS
    ).dropDuplicates(["reply_id"])


def merge_model_replies(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Seed a table from the stored documents and upsert replies, keeping one text per request."""
    store = TableStore(spark, output or new_result_folder(spark, "recommendations"))
    replies.merge_documents(store, read_table(spark, sf_dir, "recommendation_docs"))
    replies.merge_replies(store, read_table(spark, sf_dir, "model_replies"))
    return replies.LATEST_TEXTS_TABLE.read(store.tables()).drop("written_at")


def model_usage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report failures, truncated answers, token usage and latency per model and month."""
    requests = read_table(spark, sf_dir, "model_requests")
    return replies.aggregate_monthly_usage(
        requests, read_table(spark, sf_dir, "model_replies")
    )
