"""Validation rules, expressed as column predicates on typed records.

A range check on a missing or malformed number evaluates to null rather than false. A record with
no other failure is *undecided*: it is dropped by both a filter on ``verdict`` and its negation.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from riskframe.curation.spec import DEFAULT_SPEC, CurationSpec
from riskframe.functions.reuse import built_once
from riskframe.functions.text import concat_matching_names


def check_required(columns: Sequence[str]) -> dict[str, Column]:
    """Return a predicate per column that checks it is neither null nor empty."""
    return {name: isnotnull(name) & (col(name) != "") for name in columns}


def check_ranges(bounds: Mapping[str, tuple[float, float]]) -> dict[str, Column]:
    """Return an inclusive range check per column. NaN fails the check; null evaluates to null."""
    return {name: col(name).between(low, high) for name, (low, high) in bounds.items()}


@built_once
def verdict(spec: CurationSpec = DEFAULT_SPEC) -> Column:
    """Return the validation result: true if valid, false if a rule fails, null if undecided."""
    return reduce(operator.and_, _build_checks(spec).values())


@built_once
def rule_failures(spec: CurationSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Return a non-null failure flag per rule, treating a null check result as a failure."""
    return {
        rule: ~check.eqNullSafe(True) for rule, check in _build_checks(spec).items()
    }


@built_once
def failed_rules(spec: CurationSpec = DEFAULT_SPEC) -> Column:
    """Return the names of the failed rules, comma-separated in alphabetical order."""
    return concat_matching_names(rule_failures(spec))


def _build_checks(spec: CurationSpec) -> dict[str, Column]:
    return check_required(spec.required) | check_ranges(spec.bounds)
