"""Weighted stratified sampling of curated records for single-machine tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from riskframe.curation.records import deduplicate_records
from riskframe.operators.ranking import get_top_rows
from riskframe.session import ScratchTables, materialize

STRATIFICATION_COLUMNS = ["domain", "risk_level"]


def draw_stratified_sample(
    curated_df: DataFrame, rows_per_stratum: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``rows_per_stratum`` distinct records per domain and risk level.

    Selects the records with the lowest seeded hash of ``record_id``, so sampling is uniform within
    each stratum and independent of partitioning. ``weight`` is the number of records that each
    sampled record represents.

    Sampling uses only IDs and stratification columns. The sampled IDs (at most ``rows_per_stratum``
    for each of 30 strata) are pushed down to the scan as a filter, so only matching rows are
    fully parsed.
    """
    sampling_hash = xxhash64(lit(seed), "record_id")
    sample_row_number = (
        row_number()
        .over(Window.partitionBy(STRATIFICATION_COLUMNS).orderBy("record_id"))
        .alias("draw_no")
    )
    weight = (col("size") / least("size", lit(rows_per_stratum))).alias("weight")
    with ScratchTables(curated_df.sparkSession, "strata") as scratch:
        population_df = scratch.store(
            deduplicate_records(curated_df, *STRATIFICATION_COLUMNS)
        )
        stratum_sizes_df = population_df.groupBy(STRATIFICATION_COLUMNS).agg(
            count("*").alias("size")
        )
        sampled_keys_df = get_top_rows(
            population_df,
            [sampling_hash, "record_id"],
            rows_per_stratum,
            by=STRATIFICATION_COLUMNS,
        ).join(stratum_sizes_df, STRATIFICATION_COLUMNS)
        sample_weights_df = materialize(
            sampled_keys_df.select("record_id", sample_row_number, weight)
        )
    sampled_ids_sql = ", ".join(
        str(row.record_id) for row in sample_weights_df.select("record_id").collect()
    )
    sampled_records_df = curated_df.where(
        f"record_id IN ({sampled_ids_sql or 'NULL'})"
    ).dropDuplicates(["record_id"])
    return sampled_records_df.join(sample_weights_df, "record_id")
