"""Compare the model's advice on each role with the role's measured risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    lower,
    transform,
    when,
)

from riskframe.advice.parsing import explode_sections
from riskframe.advice.rules import EMPLOYERS, EXPOSED, PRESERVE
from riskframe.columns import RISK
from riskframe.curation.spec import PERCENT_THRESHOLDS
from riskframe.functions.numbers import round_for_comparison

_MENTION_COLUMN_SECTIONS = {
    "exposed_docs": EXPOSED,
    "employer_docs": EMPLOYERS,
    "preserve_docs": PRESERVE,
}


def aggregate_role_risk(curated: DataFrame) -> DataFrame:
    """Compute ``curated_rows`` and ``mean_risk`` per ``role_key``, the lowercased job title."""
    return curated.groupBy(lower("job_role").alias("role_key")).agg(
        count("*").alias("curated_rows"), avg(RISK).alias("mean_risk")
    )


def is_low_risk() -> Column:
    """Check whether a role's ``mean_risk`` is in the lowest band."""
    return round_for_comparison("mean_risk") <= PERCENT_THRESHOLDS[0]


def is_high_risk() -> Column:
    """Check whether a role's ``mean_risk`` is in the highest band."""
    return round_for_comparison("mean_risk") > PERCENT_THRESHOLDS[1]


def compare_with_measurements(responses: DataFrame, curated: DataFrame) -> DataFrame:
    """Count the responses that mention each role per section, and join the role's measured risk.

    A contradiction is a low-risk role listed as exposed, or a high-risk role as worth preserving.
    """
    titles = array_distinct(transform("entries.job_role", lambda title: lower(title)))
    section = col("section")
    mentions = (
        explode_sections(responses, keep=[])
        .select("section", explode(array_remove(titles, "")).alias("role_key"))
        .groupBy("role_key")
        .agg(
            *(
                count_if(section == spec.name).alias(name)
                for name, spec in _MENTION_COLUMN_SECTIONS.items()
            )
        )
    )
    contradicting_docs = (
        when(is_low_risk(), col("exposed_docs"))
        .when(is_high_risk(), col("preserve_docs"))
        .otherwise(0)
    )
    return (
        mentions.join(aggregate_role_risk(curated), "role_key", "left")
        .fillna({"curated_rows": 0})
        .withColumn("contradicting_docs", contradicting_docs)
    )
