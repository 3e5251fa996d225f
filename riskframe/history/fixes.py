"""Auditors' corrections to quarantined records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    struct,
    try_element_at,
    when,
)

from riskframe.columns import INPUT_COLUMNS, RISK
from riskframe.curation.cleaning import clean_and_cast_records
from riskframe.curation.records import (
    QUARANTINE,
    VALIDATION_RESULT_COLUMN,
    validate_typed_records,
)
from riskframe.curation.scoring import risk_band, risk_percent
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.curation.validation import failed_rules
from riskframe.history.store import append_validated_records, read_stored_quarantine
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ranking import get_latest_rows
from riskframe.operators.upsert import KeyedTable
from riskframe.session import ScratchTables
from riskframe.sources.store import TableStore

_RECHECKS_TABLE = KeyedTable("rechecks", ["record_id"])


def apply_fixes(
    quarantine: DataFrame, fixes: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Apply the latest fix for each field to the quarantined rows and revalidate them.

    Columns are cleaned independently, so cleaning the fixes is equivalent to cleaning the
    corrected raw record. ``fixed_columns`` is the number of fields replaced in each row.
    """
    fixed_columns = col("fix.columns")
    corrected_values = {
        name: when(array_contains(fixed_columns, name), col(f"fix.{name}")).otherwise(
            col(name)
        )
        for name in INPUT_COLUMNS
    }
    corrected = lookup_join(
        quarantine, _aggregate_fixes_by_record(fixes), ["record_id"], "left"
    ).withColumns(
        {
            **corrected_values,
            "fixed_columns": coalesce(array_size(fixed_columns), lit(0)),
        }
    )
    return validate_typed_records(
        corrected.drop("fix", "failed_rules", "undecided"), spec
    )


def replay_quarantine(
    store: TableStore, fixes: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Move records that are valid after fixes to curated, and report all records ever revalidated.

    Fixes set absolute values and the report is committed atomically with the tables, so replay is
    idempotent, even after an interruption: a rerun changes neither table and returns the same rows.
    """
    with ScratchTables(store.spark, "replay") as scratch, store.commit() as commit:
        validated = scratch.store(
            apply_fixes(read_stored_quarantine(commit), fixes, spec)
        )
        commit.clear(QUARANTINE)
        append_validated_records(commit, validated.drop("fixed_columns"), spec)
        _RECHECKS_TABLE.merge(commit, _build_recheck_report(validated, spec))
    return _RECHECKS_TABLE.read(store.tables())


def _build_recheck_report(validated: DataFrame, spec: CurationSpec) -> DataFrame:
    is_recovered = col(VALIDATION_RESULT_COLUMN).eqNullSafe(True)
    return (
        risk_band(risk_percent(validated), spec.cuts)
        .select(
            "record_id",
            "fixed_columns",
            is_recovered.alias("recovered"),
            "job_role",
            "domain",
            failed_rules(spec).alias("failed_rules"),
            *(
                when(is_recovered, col(name)).alias(name)
                for name in (RISK, "risk_level")
            ),
        )
        .distinct()
    )


def _aggregate_fixes_by_record(fixes: DataFrame) -> DataFrame:
    """Build one ``fix`` struct per record with its fixed ``columns`` (up to 18) and typed values."""
    valid_fixes = fixes.where(
        isnotnull("record_id") & col("column_name").isin(*INPUT_COLUMNS)
    )
    latest_fixes = get_latest_rows(
        valid_fixes, ["record_id", "column_name"], version=["fixed_at", "fix_id"]
    )
    values_by_column = map_from_entries(
        collect_list(struct("column_name", "new_value"))
    )
    pivoted_fixes = (
        latest_fixes.groupBy("record_id")
        .agg(values_by_column.alias("cells"))
        .withColumns(
            {name: try_element_at("cells", lit(name)) for name in INPUT_COLUMNS}
        )
    )
    fix = struct(map_keys("cells").alias("columns"), *INPUT_COLUMNS)
    return clean_and_cast_records(pivoted_fixes).select("record_id", fix.alias("fix"))
