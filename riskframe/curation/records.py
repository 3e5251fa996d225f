"""Validate raw records and split them into curated and quarantined records.

Every step is a projection or a filter, so curation never shuffles and also supports streaming.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from riskframe.columns import INPUT_COLUMNS, PERCENT_COLUMNS, INTEGER_COLUMNS
from riskframe.curation.cleaning import map_domain, clean_and_cast_records
from riskframe.curation.scoring import derive_scores, score_records, truncate_integers
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.curation.validation import failed_rules, verdict
from riskframe.functions.numbers import truncate_to_int
from riskframe.operators.rows import require_columns, where_computed
from riskframe.sources.tables import read_table

VALIDATION_RESULT_COLUMN = "_verdict"
DESTINATION = "destination"
CURATED = "curated"
QUARANTINE = "quarantine"
_DERIVED_COLUMNS = (*PERCENT_COLUMNS, "risk_level")
_QUARANTINE_REASON_COLUMNS = ("failed_rules", "undecided")


def validate_records(raw_df: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """Clean and cast all records, then add their domain and validation result.

    Both the curated and quarantine outputs are derived from the returned DataFrame.
    """
    return validate_typed_records(
        clean_and_cast_records(require_columns(raw_df, INPUT_COLUMNS, "The input")),
        spec,
    )


def validate_typed_records(
    typed_df: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the domain and validation result to records that are already typed."""
    return map_domain(typed_df, spec.taxonomy).withColumn(
        VALIDATION_RESULT_COLUMN, verdict(spec)
    )


def select_valid_rows(
    validated_df: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Select and score the records that pass every validation rule."""
    return score_records(
        where_computed(validated_df, col(VALIDATION_RESULT_COLUMN)).drop(
            VALIDATION_RESULT_COLUMN
        ),
        spec.cuts,
    )


def select_quarantined_rows(
    validated_df: DataFrame,
    spec: CurationSpec = DEFAULT_SPEC,
    keep_undecided: bool = True,
) -> DataFrame:
    """Return the records that did not pass validation, with their ``failed_rules``.

    ``undecided`` flags records whose only failures are missing or malformed numbers. If
    ``keep_undecided`` is false, they are dropped and appear in neither output.
    """
    is_valid = col(VALIDATION_RESULT_COLUMN)
    rejected_df = where_computed(
        validated_df, ~is_valid.eqNullSafe(True) if keep_undecided else ~is_valid
    )
    reason_columns = {
        "failed_rules": failed_rules(spec),
        "undecided": is_valid.isNull(),
    }
    return rejected_df.withColumns(reason_columns).drop(VALIDATION_RESULT_COLUMN)


def route_records(
    validated_df: DataFrame, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Tag each record with a ``destination`` so both outputs can be written in a single pass.

    Columns specific to the other destination are null. Use ``select_destination`` to restore each
    output's schema.
    """
    is_valid = col(VALIDATION_RESULT_COLUMN).eqNullSafe(True)
    integer_exprs = (
        when(is_valid, truncate_to_int(col(c))).otherwise(col(c))
        for c in INTEGER_COLUMNS
    )
    columns = {
        **{name: when(is_valid, col(name)) for name in _DERIVED_COLUMNS},
        **dict(zip(INTEGER_COLUMNS, integer_exprs)),
        "failed_rules": when(~is_valid, failed_rules(spec)),
        "undecided": when(~is_valid, isnull(VALIDATION_RESULT_COLUMN)),
        DESTINATION: when(is_valid, CURATED).otherwise(QUARANTINE),
    }
    # Codegen barrier: if fused with parsing, the generated method would be too large for the JVM
    # to compile.
    parsed_df = where_computed(validated_df, lit(True))
    return (
        derive_scores(parsed_df, spec.cuts)
        .withColumns(columns)
        .drop(VALIDATION_RESULT_COLUMN)
    )


def select_destination(destination: str, routed_df: DataFrame) -> DataFrame:
    """Project rows already routed to ``destination`` onto that table's schema."""
    if destination == CURATED:
        return truncate_integers(routed_df.drop(*_QUARANTINE_REASON_COLUMNS))
    return routed_df.drop(*_DERIVED_COLUMNS)


def curate(raw_df: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the valid records of ``raw_df``, cleaned and scored. Duplicates are preserved."""
    return select_valid_rows(validate_records(raw_df, spec), spec)


def load_curated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and curate the ``job_records`` table in ``data_dir``."""
    return curate(read_table(spark, data_dir, "job_records"))


def deduplicate_records(records_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and ``columns``, dropping exact duplicates caused by loader retries."""
    return records_df.select("record_id", *columns).distinct()
