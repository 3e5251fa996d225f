"""Batch generation. Model calls are billed, so prompts are deduplicated and answers are cached."""

import logging
import math
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, pmod, sha2, struct, to_json, xxhash64

from riskframe.generation.models import DEFAULT_POLICY, ModelClient, CallPolicy, Model
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import create_local_df
from riskframe.session import materialize_table, scratch_folder
from riskframe.sources import files
from riskframe.sources.responses import TEXT_FIELD, write_responses

logger = logging.getLogger(__name__)

ANSWER_SCHEMA = f"call_key string, model_id string, {TEXT_FIELD} string, error string"


def generate(
    calls: DataFrame, model: Model, policy: CallPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Send each row's ``prompt`` to its ``model_id``, recording failures in the ``error`` column.

    Runs ``policy.max_concurrency`` tasks, each making its calls sequentially. Every action on the
    result calls the model again, so write it out once and keep speculative execution disabled.
    """

    def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = ModelClient(model, policy, lane=TaskContext.get().partitionId())
        for batch in batches:
            outcomes = [
                _try_call_model(client, *call)
                for call in zip(batch.model_id, batch.prompt)
            ]
            results = pd.DataFrame(
                outcomes, batch.index, [TEXT_FIELD, "error"], dtype=object
            )
            yield batch[["call_key", "model_id"]].join(results)

    partitioned = calls.select("call_key", "model_id", "prompt").repartition(
        policy.max_concurrency
    )
    return partitioned.mapInPandas(call_model, ANSWER_SCHEMA)


def answer_prompts(
    prompts: DataFrame, model: Model, path: str, policy: CallPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Replace each row's ``prompt`` with its ``call_key`` and answer (null if the call failed).

    Answers are cached as JSON Lines in ``path``, keyed by a hash of model and prompt. They are saved
    per batch, so an interruption loses at most one batch and a restart sends only unanswered calls.
    """
    spark = prompts.sparkSession
    call_key = sha2(to_json(struct("model_id", "prompt")), 256)
    keyed = materialize_table(prompts.withColumn("call_key", call_key))
    calls = keyed.select("call_key", "model_id", "prompt").dropDuplicates(["call_key"])
    pending = calls.join(read_cached_answers(spark, path), "call_key", "left_anti")
    for batch in _split_into_batches(pending, policy.calls_per_wave):
        observation = Observation()
        results = generate(batch, model, policy).observe(
            observation, count("error").alias("failed")
        )
        write_responses(results, path)
        if failed_count := observation.get["failed"]:
            logger.warning(
                "%d calls failed and stay pending; the errors are in %s",
                failed_count,
                path,
            )
    return lookup_join(
        keyed.drop("prompt"), read_cached_answers(spark, path), ["call_key"], "left"
    )


def read_cached_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read the successful answers cached in ``path``, deduplicated by ``call_key``."""
    if files.exists(spark, path):
        results = spark.read.schema(ANSWER_SCHEMA).json(path)
    else:
        results = create_local_df(spark, [], ANSWER_SCHEMA)
    return results.select("call_key", TEXT_FIELD).dropna().dropDuplicates(["call_key"])


def _try_call_model(
    client: ModelClient, model_id: str, prompt: str
) -> tuple[str | None, str | None]:
    try:
        return client.ask(model_id, prompt), None
    except Exception as error:
        # Failing the task would discard its completed answers, and a retry would be billed again.
        return None, repr(error)


def _split_into_batches(calls: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Split calls into batches of about ``batch_size`` rows, each reading only its own files."""
    spark = calls.sparkSession
    num_batches = math.ceil(calls.count() / batch_size)
    if num_batches == 1:
        yield calls
    elif num_batches > 1:
        batched = calls.withColumn("wave", pmod(xxhash64("call_key"), lit(num_batches)))
        with scratch_folder(spark, "waves") as staging_dir:
            batched.repartition("wave").write.parquet(staging_dir, partitionBy="wave")
            for partition in files.list_names(spark, f"{staging_dir}/wave=*"):
                yield spark.read.schema(calls.schema).parquet(
                    f"{staging_dir}/{partition}"
                )
