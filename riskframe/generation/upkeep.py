"""Incremental advice refresh for groups whose highest- or lowest-risk records changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from riskframe.generation.batch import answer_prompts
from riskframe.generation.prompts import AUDIENCE_COLUMNS, build_prompts
from riskframe.generation.service import ModelService
from riskframe.operators.upsert import KeyedTable
from riskframe.sources.responses import TEXT_FIELD
from riskframe.sources.store import Tables, TableStore

_ADVICE_TABLE = KeyedTable("advice", AUDIENCE_COLUMNS)
_BLOCK_COLUMNS = ["high_block", "low_block"]
_LAST_RUN = "last_run"


def refresh_advice(
    store: TableStore, curated: DataFrame, service: ModelService, run_number: int
) -> None:
    """Generate advice for groups that have none or whose prompt blocks have changed.

    If a call fails, the group keeps its previous advice and stays pending. Responses are logged as
    they arrive, so a restart does not pay for them again. Repeating the latest ``run_number``
    retries its failed calls; an older run is skipped because its records are stale.
    """
    if run_number < store.tables().notes.get(_LAST_RUN, run_number):
        return
    with store.commit() as commit:
        pending = build_prompts(curated, AUDIENCE_COLUMNS).withColumn(
            "model_id", lit(service.model_id)
        )
        answer_count = lit(1).cast("bigint")
        if _ADVICE_TABLE.name in commit:
            stored = _ADVICE_TABLE.read(commit)
            previous = stored.select(
                *AUDIENCE_COLUMNS, "answers", struct(*_BLOCK_COLUMNS).alias("answered")
            )
            is_unchanged = struct(*_BLOCK_COLUMNS).eqNullSafe(col("answered"))
            pending = (
                pending.join(previous, AUDIENCE_COLUMNS, "left")
                .where(~is_unchanged)
                .drop("answered")
            )
            answer_count += zeroifnull("answers")
        responses = answer_prompts(
            pending, service.model, f"{store.path}/calls", service.policy
        )
        updates = responses.dropna(subset=TEXT_FIELD).withColumns(
            {"answers": answer_count, "run": lit(run_number)}
        )
        _ADVICE_TABLE.merge(
            commit,
            updates.select(
                *AUDIENCE_COLUMNS, "run", "answers", *_BLOCK_COLUMNS, TEXT_FIELD
            ),
        )
        commit.notes[_LAST_RUN] = run_number


def read_stored_advice(tables: Tables) -> DataFrame:
    """Read each group's advice with its status in the latest run: new, refreshed or kept."""
    status = (
        when(col("run") < tables.notes[_LAST_RUN], "kept")
        .when(col("answers") == 1, "new")
        .otherwise("refreshed")
    )
    advice = _ADVICE_TABLE.read(tables)
    return advice.select(
        *AUDIENCE_COLUMNS,
        status.alias("status"),
        "answers",
        *_BLOCK_COLUMNS,
        TEXT_FIELD,
    )
