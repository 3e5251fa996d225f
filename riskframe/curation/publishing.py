"""Publish curated records as a catalog table for SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct

from riskframe.columns import CURATED_COLUMNS, EXPOSURE, RISK, SALARY
from riskframe.operators.rows import require_columns


def publish_table(curated_df: DataFrame, name: str, path: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` at ``path`` with all rows and columns, and return it.

    The table is partitioned by domain to enable partition pruning. Rows are not repartitioned
    before the write, because shuffling by domain would send an entire domain to a single task.
    """
    require_columns(curated_df, CURATED_COLUMNS, "The curated input")
    curated_df.write.saveAsTable(
        name, format="parquet", mode="overwrite", partitionBy="domain", path=path
    )
    return curated_df.sparkSession.table(name)


def summarize_table(published_df: DataFrame) -> DataFrame:
    """Compute summary statistics for a curated table by domain and risk level."""
    return published_df.groupBy("domain", "risk_level").agg(
        count("*").alias("row_count"),
        count_distinct("job_role").alias("role_count"),
        avg(RISK).alias("mean_risk"),
        avg(EXPOSURE).alias("mean_exposure"),
        F.sum(SALARY).alias("salary_total"),
    )
