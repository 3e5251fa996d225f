"""Streaming jobs on the logs of model requests and replies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from riskframe.advice.parsing import extract_advice
from riskframe.generation.replies import (
    decode_replies,
    is_usable,
    filter_usable_replies,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import union_all
from riskframe.operators.upsert import KeyedTable
from riskframe.session import materialize
from riskframe.sources.store import Commit, Tables, TableStore
from riskframe.streaming.runtime import (
    DAY_COLUMN,
    deduplicate_across_batches,
    append_sorted_by_day,
    build_day_filter,
    build_store_writer,
)

ADVICE_TABLE = "advice"
STATUS_OPEN = "open"
_ATTEMPTS, _CLOCK = "attempts", "clock"
_REQUESTS = KeyedTable("requests", ["request_id"])
_REQUEST_COLUMNS = ("request_id", "model_id", "at", DAY_COLUMN)


def build_advice_writer(replies_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a writer that appends each usable reply's advice lines to ``advice`` exactly once."""
    id_columns = ["reply_id", "request_id"]

    def append_advice(commit: Commit, batch_df: DataFrame) -> None:
        deduplicated_df = deduplicate_across_batches(
            commit, batch_df, "reply_id", "replied_at"
        )
        advice_df = extract_advice(deduplicated_df, keep=id_columns)
        output_columns = (
            "reply_id",
            "section",
            "item_no",
            "request_id",
            "job_role",
            "advice",
        )
        commit.append(ADVICE_TABLE, advice_df.select(*output_columns))

    return build_store_writer(
        filter_usable_replies(replies_df).select(*id_columns, "replied_at", "text"),
        store,
        append_advice,
    )


def build_matching_writer(
    requests_df: DataFrame,
    replies_df: DataFrame,
    store: TableStore,
    timeout: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Build a writer that maintains each request's status from the replies within ``timeout``.

    A request without a usable reply stays ``'open'`` until the event time of either stream passes
    its deadline, then becomes ``'failed'`` or ``'timed_out'``. Requests and replies may arrive in
    any order and with any delay: a late-arriving reply timestamped within the timeout still
    corrects the status.
    """
    request_events_df = requests_df.select(
        "request_id", "model_id", col("requested_at").alias("at")
    )
    reply_events_df = decode_replies(replies_df.dropna(subset="request_id")).select(
        "request_id",
        "reply_id",
        col("replied_at").alias("at"),
        is_usable().alias("usable"),
    )
    events_df = union_all([request_events_df, reply_events_df]).withColumn(
        "event", struct("request_id", "reply_id")
    )
    return build_store_writer(
        events_df,
        store,
        lambda commit, batch_df: _update_request_statuses(commit, batch_df, timeout),
    )


def get_request_statuses(tables: Tables, final: bool = False) -> DataFrame:
    """Return each request's stored status. If ``final`` is set, treat open requests as expired."""
    status = _status_column(is_over=lit(True)) if final else col("status")
    requests_df = _REQUESTS.read(tables)
    return requests_df.select(
        "request_id", "model_id", "attempts", status, "answer.reply_id"
    )


def _update_request_statuses(
    commit: Commit, batch_df: DataFrame, timeout: timedelta
) -> None:
    """Upsert the status of requests that are new, have a new reply, or have just expired."""
    events_df = deduplicate_across_batches(commit, batch_df, "event", "at")
    event_time = col("at")
    previous_max_time = _max_event_time(commit)
    new_max_time = greatest(F.max(event_time), previous_max_time).cast("string")
    commit.notes[_CLOCK] = events_df.agg(new_max_time).first()[0]

    is_reply = isnotnull("reply_id")
    replies_df = events_df.where(is_reply).select(
        "reply_id", "request_id", "at", "usable", DAY_COLUMN
    )
    replies_df = append_sorted_by_day(commit, _ATTEMPTS, replies_df)
    requests_df = events_df.where(~is_reply).select(*_REQUEST_COLUMNS)
    if _REQUESTS.name in commit:
        request_day_filter = build_day_filter(
            replies_df, event_time - timeout, event_time
        )
        replied_df = _REQUESTS.read(commit, request_day_filter).join(
            replies_df, "request_id", "left_semi"
        )
        is_newly_expired = event_time.between(
            previous_max_time - timeout, _max_event_time(commit) - timeout
        )
        expired_df = _REQUESTS.read(commit, is_newly_expired)
        affected_df = (
            replied_df.unionByName(expired_df).select(*_REQUEST_COLUMNS).distinct()
        )
        requests_df = materialize(requests_df.union(affected_df))
        replies_df = commit.read(_ATTEMPTS).where(
            build_day_filter(requests_df, event_time, event_time + timeout)
        )

    request_times_df = requests_df.select("request_id", event_time.alias("since"))
    is_within_timeout = event_time.between(col("since"), col("since") + timeout)
    first_usable_reply = F.min(when(col("usable"), struct("at", "reply_id"))).alias(
        "answer"
    )
    outcomes = (
        lookup_join(replies_df, request_times_df, ["request_id"])
        .where(is_within_timeout)
        .groupBy("request_id")
    )
    outcomes = outcomes.agg(count("*").alias("attempts"), first_usable_reply)
    updates_df = requests_df.join(outcomes, "request_id", "left").fillna(
        {"attempts": 0}
    )
    _REQUESTS.merge(
        commit,
        updates_df.select(
            "*", _status_column(is_over=event_time + timeout < _max_event_time(commit))
        ),
    )


def _max_event_time(tables: Tables) -> Column:
    """Return the maximum event time seen on either stream."""
    return lit(tables.notes.get(_CLOCK)).cast("timestamp_ntz")


def _status_column(is_over: Column) -> Column:
    return (
        when(isnotnull("answer"), "answered")
        .when(~is_over, STATUS_OPEN)
        .when(col("attempts") > 0, "failed")
        .otherwise("timed_out")
        .alias("status")
    )
