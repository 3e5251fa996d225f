"""Request and raw reply logs: reply parsing, usage metrics and pending requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, lit, when, zeroifnull

from riskframe.advice.parsing import decode_documents
from riskframe.functions.json_fields import integer_at, parse_json_object, string_at
from riskframe.functions.times import month_start, seconds_between
from riskframe.operators.rows import where_computed
from riskframe.operators.upsert import KeyedTable
from riskframe.sources.responses import TEXT_FIELD
from riskframe.sources.store import TableStore

TOKEN_COUNTS = ("input_tokens", "output_tokens")
# Latest text per request. 'reply' sorts after 'document', so replies win timestamp ties.
LATEST_TEXTS_TABLE = KeyedTable(
    "texts", ["request_id"], version=["written_at", "origin", "origin_id"]
)


def decode_replies(replies: DataFrame) -> DataFrame:
    """Replace each ``body`` with its parsed ``outcome``, ``text``, ``stop_reason`` and token counts.

    A reply is usable if the call succeeded and its first content block contains text.
    """
    succeeded = col("status_code").eqNullSafe(200)
    body = when(succeeded, col("body"))
    reply = col("_reply")
    fields = {
        "text": string_at(reply, "content", 0, "text"),
        "stop_reason": string_at(reply, "stop_reason"),
        **{name: integer_at(reply, "usage", name) for name in TOKEN_COUNTS},
    }
    outcome = (
        when(~succeeded, "error")
        .when(reply.isNull(), "unreadable")
        .when(is_usable(), "usable")
        .otherwise("no_text")
    )
    return (
        replies.withColumn(
            "_reply", parse_json_object(body, "content", "stop_reason", "usage")
        )
        .withColumns(fields)
        .withColumn("outcome", outcome)
        .drop("body", "_reply")
    )


def is_usable() -> Column:
    """Return whether a decoded reply or document has non-null text."""
    return isnotnull("text")


def filter_usable_replies(replies: DataFrame) -> DataFrame:
    """Decode replies and keep those with non-null text."""
    return where_computed(decode_replies(replies), is_usable())


def find_pending_requests(
    requests: DataFrame, replies: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return deduplicated requests that have a prompt but no stored document or usable reply."""
    answered_ids = documents.select("request_id").union(
        filter_usable_replies(replies).select("request_id")
    )
    return (
        requests.where(col("prompt") != "")
        .select("request_id", "model_id", "prompt")
        .dropDuplicates(["request_id"])
        .join(answered_ids.distinct(), "request_id", "left_anti")
    )


def merge_documents(store: TableStore, documents: DataFrame) -> None:
    """Upsert stored documents into ``LATEST_TEXTS_TABLE``, keeping the latest text per request."""
    _merge_texts(
        store, decode_documents(documents), "document", "response_id", "stored_at"
    )


def merge_replies(store: TableStore, replies: DataFrame) -> None:
    """Upsert replies into ``LATEST_TEXTS_TABLE``. Failed or older replies never overwrite a row."""
    _merge_texts(store, decode_replies(replies), "reply", "reply_id", "replied_at")


def aggregate_monthly_usage(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Aggregate failures, truncated replies, tokens and latency by model and request month.

    Replies are pre-aggregated to one row per request, so retries do not fan out the join.
    """
    usable = col("usable")
    reply_columns = [
        "reply_id",
        "request_id",
        "replied_at",
        "stop_reason",
        *TOKEN_COUNTS,
    ]
    counts = {
        "replies": F.count("*"),
        "failed_replies": count_if(~usable),
        "cut_off_replies": count_if(usable & (col("stop_reason") == "max_tokens")),
        **{name: F.sum(name) for name in TOKEN_COUNTS},
    }
    request_metrics = (
        decode_replies(replies)
        .select(*reply_columns, is_usable().alias("usable"))
        .distinct()
        .groupBy("request_id")
        .agg(
            F.min(when(usable, col("replied_at"))).alias("answered_at"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    latency_seconds = seconds_between(col("requested_at"), col("answered_at")).cast(
        "double"
    )
    return (
        requests.select("request_id", "model_id", "requested_at")
        .dropDuplicates(["request_id"])
        .join(request_metrics, "request_id", "left")
        .groupBy("model_id", month_start(col("requested_at")).alias("month_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count("answered_at").alias("answered"),
            *(F.sum(zeroifnull(name)).alias(name) for name in counts),
            avg(latency_seconds).alias("mean_wait_seconds"),
        )
    )


def _merge_texts(
    store: TableStore, decoded: DataFrame, origin: str, id_column: str, time_column: str
) -> None:
    texts = where_computed(decoded.dropna(subset="request_id"), is_usable()).select(
        "request_id",
        lit(origin).alias("origin"),
        col(id_column).alias("origin_id"),
        col("text").alias(TEXT_FIELD),
        col(time_column).alias("written_at"),
    )
    with store.commit() as commit:
        LATEST_TEXTS_TABLE.merge(commit, texts)
