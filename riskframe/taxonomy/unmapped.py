"""Analysis of titles missing from the taxonomy. Records are aggregated by title before matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    desc,
    levenshtein,
    lit,
    lower,
    struct,
)

from riskframe.curation.spec import TAXONOMY, Taxonomy, invert_taxonomy
from riskframe.functions.text import blank_to_null
from riskframe.operators.ranking import get_top_rows
from riskframe.operators.rows import where_computed


def count_unmapped_titles(
    records_df: DataFrame, taxonomy: Taxonomy = TAXONOMY
) -> DataFrame:
    """Return the ``row_count`` of each unmapped title, trimmed and lowercased as ``role_key``."""
    titles_df = records_df.select(
        lower(blank_to_null(col("job_role"))).alias("role_key")
    )
    unmapped_df = where_computed(
        titles_df, ~col("role_key").isin(*invert_taxonomy(taxonomy))
    )
    return unmapped_df.groupBy("role_key").agg(count("*").alias("row_count"))


def get_most_frequent_titles(titles_df: DataFrame, k: int = 25) -> DataFrame:
    """Return the top ``k`` titles by row count, the best candidates to add to the taxonomy."""
    return get_top_rows(titles_df, [desc("row_count"), "role_key"], k)


def suggest_roles(
    titles_df: DataFrame, taxonomy: Taxonomy = TAXONOMY, max_edits: int = 2
) -> DataFrame:
    """Add the nearest known role within a Levenshtein distance of ``max_edits``, if any."""

    def build_candidate(role: str, domain: str) -> Column:
        return struct(
            levenshtein("role_key", lit(role), max_edits).alias("edits"),
            lit(role).alias("suggested_role"),
            lit(domain).alias("suggested_domain"),
        )

    candidates = array(
        *(build_candidate(*entry) for entry in invert_taxonomy(taxonomy).items())
    )
    best_match = array_min(
        F.filter(candidates, lambda candidate: candidate["edits"] >= 0)
    )
    return titles_df.withColumn("nearest", best_match).select(
        *titles_df.columns,
        "nearest.suggested_role",
        "nearest.suggested_domain",
        "nearest.edits"
    )
