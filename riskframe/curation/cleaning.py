"""Clean raw strings and cast them to typed values. No records are rejected at this stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    trim,
    try_element_at,
)

from riskframe.columns import MEASURES, REQUIRED_TEXT, TOOL
from riskframe.curation.spec import (
    OTHER_DOMAIN,
    TAXONOMY,
    UNKNOWN_TOOL,
    Taxonomy,
    invert_taxonomy,
)
from riskframe.functions.numbers import parsed_columns
from riskframe.functions.reuse import built_once
from riskframe.functions.text import blank_to_null


def normalize_text(df: DataFrame, columns: Sequence[str] = REQUIRED_TEXT) -> DataFrame:
    """Trim ASCII spaces, preserving case, tabs and non-breaking spaces."""
    return df.withColumns({name: trim(name) for name in columns})


def impute_blank(
    df: DataFrame, column: str = TOOL, value: str = UNKNOWN_TOOL
) -> DataFrame:
    """Trim a column and replace nulls and blanks with ``value``."""
    return df.withColumn(column, coalesce(blank_to_null(col(column)), lit(value)))


def cast_numeric(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Cast string columns to double, skipping existing doubles. Malformed values become null."""
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}
    return df.withColumns(
        parsed_columns(tuple(name for name in columns if name not in double_columns))
    )


def clean_and_cast_records(raw_df: DataFrame) -> DataFrame:
    """Clean the four text columns and parse the 14 measures. Other columns pass through."""
    return (
        raw_df.transform(normalize_text).transform(impute_blank).transform(cast_numeric)
    )


def map_domain(df: DataFrame, taxonomy: Taxonomy = TAXONOMY) -> DataFrame:
    """Add the ``domain`` of each ``job_role``, ignoring case; unknown titles get ``'Other'``.

    The taxonomy is inlined as a map literal to avoid a join. For a taxonomy stored as a table, see
    ``riskframe.taxonomy.edits``.
    """
    return df.withColumn("domain", _lookup_domain(taxonomy))


@built_once
def _lookup_domain(taxonomy: Taxonomy) -> Column:
    entries = (
        lit(text) for entry in invert_taxonomy(taxonomy).items() for text in entry
    )
    matched_domain = try_element_at(create_map(*entries), lower("job_role"))
    return coalesce(matched_domain, lit(OTHER_DOMAIN))
