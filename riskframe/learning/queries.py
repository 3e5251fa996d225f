"""Queries that train and apply models on the tables in the data folder ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from riskframe.columns import FACTOR_SCORES, RISK_SCORE
from riskframe.curation.records import (
    VALIDATION_RESULT_COLUMN,
    validate_records,
    load_curated_records,
    deduplicate_records,
)
from riskframe.curation.spec import OTHER_DOMAIN
from riskframe.curation.validation import failed_rules
from riskframe.learning import holdout
from riskframe.learning.domains import FEATURES, DomainModel
from riskframe.learning.families import cluster_records
from riskframe.learning.risk import RiskModel, fit_factor_weights
from riskframe.operators.rows import where_computed
from riskframe.session import materialize_table, new_result_folder
from riskframe.sources import files
from riskframe.sources.tables import read_table, store_table


def fit_risk_factor_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each factor's regression weight on the risk score, overall and per domain."""
    return fit_factor_weights(load_curated_records(spark, sf_dir))


def predict_risk_level(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Predict each record's risk level from its factors, with the model's confidence.

    The model is saved in ``output``. If one already exists there, it is reused without training.
    """
    records = _prepare_unique_records(
        spark, sf_dir, RISK_SCORE, "risk_level", *FACTOR_SCORES
    )
    records = records.withColumn("held_out", holdout.is_held_out())
    model_path = f"{output or new_result_folder(spark, 'model')}/risk.json"
    if not files.is_file(spark, model_path):
        RiskModel.fit(records.where(~col("held_out"))).save(spark, model_path)
    scored = RiskModel.load(spark, model_path).with_level(records)
    holdout.report_holdout_metric(
        scored.where("held_out"), holdout.accuracy("risk_level", "predicted_level")
    )
    return scored.select(
        "record_id", "held_out", "risk_level", "predicted_level", "confidence"
    )


def estimate_missing_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute scores for records quarantined only because their risk score failed validation."""
    validated = validate_records(read_table(spark, sf_dir, "job_records"))
    usable = where_computed(validated, failed_rules().isin("", RISK_SCORE))
    labelled = usable.withColumn(
        RISK_SCORE, when(col(VALIDATION_RESULT_COLUMN), col(RISK_SCORE))
    )
    records = materialize_table(
        deduplicate_records(labelled, "domain", RISK_SCORE, *FACTOR_SCORES)
    )
    records = records.withColumn(
        "subset", holdout.subset(isnull(RISK_SCORE), "missing")
    )
    model = RiskModel.fit(_filter_subset(records, "train"))
    scored = records.select(
        "record_id",
        "subset",
        col(RISK_SCORE).alias("known_score"),
        model.score().alias("estimated_score"),
    )
    holdout.report_holdout_metric(
        _filter_subset(scored, "held_out"),
        holdout.rmse("known_score", "estimated_score"),
    )
    return scored


def predict_unmapped_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a domain for every record, training on those whose title the taxonomy maps."""
    is_unmapped = col("domain") == OTHER_DOMAIN
    records = _prepare_unique_records(spark, sf_dir, *FEATURES)
    records = records.withColumn("subset", holdout.subset(is_unmapped, "unmapped"))
    prediction = (
        DomainModel.fit(_filter_subset(records, "train"))
        .predict()
        .alias("predicted_domain")
    )
    scored = records.select("record_id", "subset", "domain", prediction)
    holdout.report_holdout_metric(
        _filter_subset(scored, "held_out"),
        holdout.accuracy("domain", "predicted_domain"),
    )
    return scored


def cluster_job_profiles(
    spark: SparkSession, sf_dir: str, *, output: str | None = None
) -> DataFrame:
    """Cluster records into nine job families and write the cluster profiles to ``output``."""
    families = cluster_records(_prepare_unique_records(spark, sf_dir, *FACTOR_SCORES))
    store_table(families.profiles, output or new_result_folder(spark, "families"))
    return families.members.select("record_id", "domain", "cluster_id", "distance")


def _prepare_unique_records(
    spark: SparkSession, sf_dir: str, *columns: str
) -> DataFrame:
    """Materialize a narrow, deduplicated table to reuse in training, evaluation and scoring."""
    return materialize_table(
        deduplicate_records(load_curated_records(spark, sf_dir), "domain", *columns)
    )


def _filter_subset(records: DataFrame, name: str) -> DataFrame:
    return records.where(col("subset") == name)
