"""Validation failure metrics per batch and per rule, and impact analysis for rule changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from riskframe.columns import RISK_SCORE
from riskframe.curation.cleaning import map_domain, clean_and_cast_records
from riskframe.curation.metrics import counter_aggregates, add_quality_status
from riskframe.curation.records import validate_records
from riskframe.curation.scoring import classify_level
from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.curation.validation import rule_failures, verdict
from riskframe.functions.aggregates import sum_where
from riskframe.functions.text import blank_to_null
from riskframe.operators.rows import add_group_placeholders

_PASSED = 0
_FAILURE_CODES = {"missing_rows": 1, "malformed_rows": 2, "out_of_range_rows": 3}


def summarize_delivery_quality(
    raw: DataFrame, by: str, spec: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the run counters, quality status and most frequently failed rule per ``by`` value."""
    failure_counts = [
        count_if(failed).alias(rule) for rule, failed in rule_failures(spec).items()
    ]
    counts = (
        validate_records(raw, spec)
        .groupBy(by)
        .agg(*counter_aggregates(), *failure_counts)
    )
    max_failures = greatest(lit(1), *spec.rules)
    worst_rule = coalesce(
        *(when(col(rule) == max_failures, rule) for rule in spec.rules)
    )
    return (
        add_quality_status(counts)
        .withColumn("worst_rule", worst_rule)
        .drop("rows_undecided", *spec.rules)
    )


def summarize_failures(raw: DataFrame, spec: CurationSpec = DEFAULT_SPEC) -> DataFrame:
    """Count each rule's failures by cause, and the rows that fail only that rule.

    The scan only counts rows per combination of failure codes; all totals derive from those counts.
    """
    blank_flags = {
        f"_blank_{rule}": blank_to_null(col(rule)).isNull() for rule in spec.rules
    }
    failure_codes = [
        _failure_code(rule, failed).alias(rule)
        for rule, failed in rule_failures(spec).items()
    ]
    combination_counts = (
        clean_and_cast_records(raw.withColumns(blank_flags))
        .groupBy(*failure_codes)
        .count()
    )
    rules_failed = sum((col(rule) != _PASSED).cast("int") for rule in spec.rules)
    per_rule = combination_counts.withColumn("rules_failed", rules_failed).unpivot(
        ["count", "rules_failed"], spec.rules, "rule", "fault"
    )
    failure_code = col("fault")
    failed = failure_code != _PASSED
    return (
        add_group_placeholders(per_rule, "rule", spec.rules)
        .groupBy("rule")
        .agg(
            *(
                sum_where("count", failure_code == code).alias(name)
                for name, code in _FAILURE_CODES.items()
            ),
            sum_where("count", failed).alias("failed_rows"),
            sum_where("count", failed & (col("rules_failed") == 1)).alias(
                "sole_cause_rows"
            ),
        )
    )


def compute_change_impact(
    raw: DataFrame, proposed: CurationSpec, current: CurationSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count records per domain by their outcome under the current and the proposed rules."""
    return (
        map_domain(clean_and_cast_records(raw), current.taxonomy)
        .groupBy(
            "domain",
            _outcome(current).alias("current_outcome"),
            _outcome(proposed).alias("proposed_outcome"),
        )
        .agg(count("*").alias("row_count"))
    )


def _failure_code(rule: str, failed: Column) -> Column:
    return (
        when(~failed, _PASSED)
        .when(col(f"_blank_{rule}"), _FAILURE_CODES["missing_rows"])
        .when(isnull(rule), _FAILURE_CODES["malformed_rows"])
        .otherwise(_FAILURE_CODES["out_of_range_rows"])
    )


def _outcome(spec: CurationSpec) -> Column:
    return when(verdict(spec), classify_level(col(RISK_SCORE), spec.cuts)).otherwise(
        "Quarantine"
    )
