"""Streaming ingestion of CSV uploads, with content deduplication and a data quality check.

Records are stored under their file's content hash, in ``content``. A late-arriving older upload can
change which of several identical files is the original; keying by hash means that only the statuses
need updating, not the records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    lit,
    sha2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from riskframe.columns import RISK
from riskframe.curation.metrics import counter_aggregates, add_quality_status
from riskframe.curation.records import VALIDATION_RESULT_COLUMN, validate_records
from riskframe.curation.scoring import risk_percent
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.history.store import append_validated_records, read_stored_records
from riskframe.intake.uploads import parse_upload_records
from riskframe.operators.lookup import lookup_join
from riskframe.operators.upsert import KeyedTable
from riskframe.session import ScratchTables, materialize
from riskframe.sources.store import Commit, Tables, TableStore
from riskframe.streaming.runtime import build_store_writer

_CONTENTS = KeyedTable("contents", ["content"])
_FILES = KeyedTable("files", ["object_key"])
_METRIC_COLUMNS = ("rows_input", "rows_curated", "rows_quarantine", "mean_risk")


def build_landing_writer(
    uploads_df: DataFrame, store: TableStore, spec: CurationSpec = DEFAULT_SPEC
) -> DataStreamWriter:
    """Build a writer that appends accepted uploads to the curated and quarantine tables.

    Each file gets a status: ``'refused'`` if it has no readable rows, ``'duplicate'`` if an
    identical file was uploaded earlier, ``'held'`` if its ratio of invalid rows is critical, and
    ``'landed'`` otherwise.
    """
    content_hash = sha2(coalesce("body", lit("")), 256)
    files_df = uploads_df.withColumn("content", content_hash)
    return build_store_writer(
        files_df, store, lambda commit, batch_df: _land_batch(commit, batch_df, spec)
    )


def get_file_statuses(tables: Tables) -> DataFrame:
    """Return each file's status and row metrics, plus the original file for duplicates."""
    return _FILES.read(tables).drop("content")


def get_landed_records(tables: Tables) -> DataFrame:
    """Return all stored records with the ``object_key`` of their source file."""
    sources_df = _CONTENTS.read(tables).select("content", "original.object_key")
    return lookup_join(read_stored_records(tables), sources_df, ["content"])


def _land_batch(commit: Commit, batch_df: DataFrame, spec: CurationSpec) -> None:
    files_df = materialize(batch_df.drop("body"))
    earliest_upload = F.min(struct("uploaded_at", "object_key")).alias("original")
    new_contents_df = batch_contents_df = files_df.groupBy("content").agg(
        earliest_upload
    )
    affected_files_df = files_df.select("object_key", "content")
    if _CONTENTS.name in commit:
        existing_df = materialize(_CONTENTS.rows_for(commit, files_df))
        new_contents_df = batch_contents_df.join(existing_df, "content", "left_anti")
        matched_df = existing_df.withColumnRenamed("original", "so_far").join(
            batch_contents_df, "content"
        )
        changed_originals_df = matched_df.where(col("original") < col("so_far")).drop(
            "so_far"
        )
        if not changed_originals_df.isEmpty():
            changed_originals_df = _CONTENTS.merge(commit, changed_originals_df).select(
                "content"
            )
            duplicates_df = lookup_join(
                _FILES.read(commit), changed_originals_df, ["content"], "left_semi"
            )
            affected_files_df = materialize(
                affected_files_df.union(
                    duplicates_df.select(*affected_files_df.columns)
                )
            )

    new_contents_df = materialize(new_contents_df)
    originals_df = new_contents_df.select("original.object_key")
    metrics_df = _curate_files(
        commit, lookup_join(batch_df, originals_df, ["object_key"], "left_semi"), spec
    )
    _CONTENTS.merge(commit, new_contents_df.join(metrics_df, "content", "left"))
    enriched_files_df = lookup_join(
        affected_files_df, _CONTENTS.rows_for(commit, affected_files_df), ["content"]
    )
    _FILES.merge(commit, _derive_file_statuses(enriched_files_df))


def _curate_files(commit: Commit, files_df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Store the rows of files that are not held and return metrics per content hash."""
    mean_risk = avg(when(col(VALIDATION_RESULT_COLUMN), col(RISK))).alias("mean_risk")
    with ScratchTables(files_df.sparkSession, "landing") as scratch:
        validated_df = scratch.store(
            validate_records(parse_upload_records(files_df, key="content"), spec)
        )
        aggregated_df = (
            risk_percent(validated_df)
            .groupBy("content")
            .agg(*counter_aggregates(), mean_risk)
        )
        is_held = (col("status") == "critical").alias("held")
        metrics_df = materialize(
            add_quality_status(aggregated_df).select(
                "content", is_held, *_METRIC_COLUMNS
            )
        )
        held_df = metrics_df.where("held").select("content")
        append_validated_records(
            commit, lookup_join(validated_df, held_df, ["content"], "left_anti"), spec
        )
    return metrics_df


def _derive_file_statuses(files_df: DataFrame) -> DataFrame:
    original_key = col("original.object_key")
    status = (
        when(isnull("rows_input"), "refused")
        .when(col("object_key") != original_key, "duplicate")
        .when(col("held"), "held")
        .otherwise("landed")
    )
    is_landed = status == "landed"
    count_columns = ("rows_curated", "rows_quarantine")
    return files_df.select(
        "object_key",
        "content",
        status.alias("status"),
        when(status == "duplicate", original_key).alias("duplicate_of"),
        zeroifnull("rows_input").alias("rows_input"),
        *(
            when(is_landed, col(name)).otherwise(0).alias(name)
            for name in count_columns
        ),
        when(is_landed, col("mean_risk")).alias("mean_risk"),
    )
