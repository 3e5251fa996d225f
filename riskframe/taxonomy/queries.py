"""Predefined taxonomy queries over the tables in the input directory ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.curation.records import load_curated_records
from riskframe.sources.tables import read_table
from riskframe.taxonomy.edits import apply_edits
from riskframe.taxonomy.spellings import cluster_spellings
from riskframe.taxonomy.unmapped import (
    get_most_frequent_titles,
    suggest_roles,
    count_unmapped_titles,
)


def remap_domains_from_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remap curated records' domains from effective-dated edits, defaulting to the built-in ones."""
    edits_df = read_table(spark, sf_dir, "taxonomy_edits")
    records_df = load_curated_records(spark, sf_dir).select(
        "record_id", "job_role", "received_at", "domain"
    )
    remapped_df = apply_edits(records_df, edits_df)
    return remapped_df.select(
        "record_id", "job_role", "builtin_domain", "edit_id", "domain"
    )


def unmapped_role_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unmapped curated titles with their closest fuzzy match in the taxonomy, if any."""
    return suggest_roles(count_unmapped_titles(load_curated_records(spark, sf_dir)))


def frequent_unmapped_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 25 most frequent unmapped titles, with exact counts over all raw records."""
    top_titles_df = get_most_frequent_titles(
        count_unmapped_titles(read_table(spark, sf_dir, "job_records"))
    )
    return top_titles_df.select(
        "position", "role_key", col("row_count").alias("estimated_rows")
    )


def cluster_role_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each spelling of a title with its canonical form and cluster-level metrics."""
    return cluster_spellings(load_curated_records(spark, sf_dir))
