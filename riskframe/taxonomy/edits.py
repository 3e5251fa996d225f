"""Domain assignment from a table of effective-dated analyst edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lower

from riskframe.functions.text import blank_to_null
from riskframe.operators.asof import asof_join
from riskframe.operators.ranking import get_latest_rows


def apply_edits(curated_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Assign each record the domain in effect for its title as of ``received_at``.

    ``edit_id`` identifies the applied edit; ties on ``valid_from`` go to the highest id. An edit
    without a domain clears the override, so the record falls back to ``builtin_domain``.
    """
    assignments_df = edits_df.select(
        lower(blank_to_null(col("job_role"))).alias("role_key"),
        "valid_from",
        "edit_id",
        blank_to_null(col("domain")).alias("domain"),
    ).dropna(subset="role_key")
    changes_df = get_latest_rows(
        assignments_df, ["role_key", "valid_from"], version=["edit_id"]
    )
    records_df = curated_df.withColumnRenamed("domain", "builtin_domain")
    records_df = records_df.withColumn("role_key", lower("job_role"))
    return (
        asof_join(
            records_df,
            changes_df,
            "role_key",
            fact_time="received_at",
            change_time="valid_from",
        )
        .withColumn("domain", coalesce("domain", "builtin_domain"))
        .drop("role_key")
    )
