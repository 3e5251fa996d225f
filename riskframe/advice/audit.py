"""Audit stored responses against the prompt's format rules, without dropping any response."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    flatten,
    lower,
    size,
    transform,
)

from riskframe.advice.parsing import with_sections
from riskframe.advice.rules import MARKUP, MAX_LINES_PER_SECTION, MAX_WORDS_PER_LINE
from riskframe.functions.text import exceeds_word_count, strip

VIOLATION_COUNT_COLUMNS = (
    "overfull_sections",
    "long_lines",
    "repeated_roles",
    "unknown_roles",
)


def supplied_roles() -> Column:
    """Return the distinct job titles supplied in a request, stripped and lowercased."""
    role_arrays = (coalesce(name, array()) for name in ("high_roles", "low_roles"))
    titles = array_compact(concat(*role_arrays))
    return array_distinct(transform(titles, lambda title: lower(strip(title))))


def audit_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per response with its violations and its request's ``model_id``, if known.

    Violations are counted within each row; only the role check needs the request. A plain join is
    used so that adaptive query execution can split partitions skewed by hot request ids.
    """
    context = requests.select(
        "request_id", "model_id", supplied_roles().alias("supplied")
    )
    joined = _count_row_level_violations(responses).join(
        context.distinct(), "request_id", "left"
    )
    supplied = coalesce("supplied", array())
    unknown_roles = F.filter("roles", lambda role: ~array_contains(supplied, role))
    no_violations = (sum(map(col, VIOLATION_COUNT_COLUMNS)) == 0) & ~col("has_markup")
    return joined.withColumn("unknown_roles", size(unknown_roles)).select(
        "response_id",
        "model_id",
        *(
            col(name).cast("bigint")
            for name in ("advice_lines", *VIOLATION_COUNT_COLUMNS)
        ),
        "has_markup",
        (no_violations & (col("advice_lines") > 0)).alias("compliant"),
    )


def compliance_by_model(audit: DataFrame) -> DataFrame:
    """Compute the violation rate of audited responses per model and violation type."""
    violations = {
        "no_advice": col("advice_lines") == 0,
        **{name: col(name) > 0 for name in VIOLATION_COUNT_COLUMNS},
        "markup": col("has_markup"),
        "any": ~col("compliant"),
    }
    model_counts = (
        audit.dropna(subset="model_id")
        .groupBy("model_id")
        .agg(
            count("*").alias("documents"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )
    violation_rate = (col("breaching") / col("documents")).alias("breach_share")
    unpivoted = model_counts.unpivot(
        ["model_id", "documents"], list(violations), "breach", "breaching"
    )
    return unpivoted.select(
        "model_id", "breach", "documents", "breaching", violation_rate
    )


def _count_row_level_violations(responses: DataFrame) -> DataFrame:
    sections = col("sections.entries")
    roles = col("section_roles")
    section_roles = transform(
        sections,
        lambda entries: transform(entries, lambda entry: lower(entry["job_role"])),
    )
    deduplicated_roles = flatten(
        transform(roles, lambda titles: array_distinct(titles))
    )
    overfull_sections = F.filter(
        roles, lambda titles: size(titles) > MAX_LINES_PER_SECTION
    )
    long_lines = F.filter(flatten(sections), _exceeds_word_limit)
    markup_flags = array(*(col("text").contains(token) for token in MARKUP))
    return (
        with_sections(responses)
        .withColumn("section_roles", section_roles)
        .select(
            "response_id",
            "request_id",
            flatten(roles).alias("roles"),
            size(flatten(roles)).alias("advice_lines"),
            size(overfull_sections).alias("overfull_sections"),
            size(long_lines).alias("long_lines"),
            (size(flatten(roles)) - size(deduplicated_roles)).alias("repeated_roles"),
            array_contains(markup_flags, True).eqNullSafe(True).alias("has_markup"),
        )
    )


def _exceeds_word_limit(entry: Column) -> Column:
    return exceeds_word_count(
        concat_ws(" ", entry["job_role"], entry["advice"]), MAX_WORDS_PER_LINE
    )
