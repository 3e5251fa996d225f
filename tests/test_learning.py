"""Tests for ML models: comparison with NumPy baselines on held-out data, and degenerate input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import col, least, lit, spark_partition_id

from riskframe.columns import FACTOR_SCORES, RISK_SCORE
from riskframe.curation.records import curate
from riskframe.learning import queries
from riskframe.learning.families import cluster_records
from riskframe.learning.risk import fit_factor_weights
from riskframe.operators.lookup import ROWS_PER_TASK_SETTING
from riskframe.session import session_settings
from riskframe.sources.tables import read_table
from tests.support import (
    run_reference_sql,
    collect_dicts,
    frame,
    record,
    collect_tuples,
    write_tables,
)

FEATURE_COLUMNS = list(FACTOR_SCORES)


@pytest.fixture(scope="module")
def records(sample_dir):
    curated_pdf = run_reference_sql(sample_dir, "curated_records").to_pandas()
    return curated_pdf.drop_duplicates("record_id").set_index("record_id").sort_index()


def to_pandas_by_record_id(df):
    return (
        df.toArrow()
        .to_pandas()
        .set_index("record_id", verify_integrity=True)
        .sort_index()
    )


def build_design_matrix(pdf):
    return np.c_[np.ones(len(pdf)), pdf[FEATURE_COLUMNS]]


def linear_fit(pdf):
    return np.linalg.lstsq(build_design_matrix(pdf), pdf[RISK_SCORE])[0]


def split(pdf):
    return pdf[pdf.index % 5 != 0], pdf[pdf.index % 5 == 0]


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def distances(points, centroids):
    return np.linalg.norm(points.to_numpy()[:, None] - centroids.to_numpy(), axis=2)


def test_factor_weights_match_numpy_least_squares(spark, data_dir):
    curated_pdf = run_reference_sql(data_dir, "curated_records").to_pandas()
    records_by_scope = {"all": curated_pdf, **dict(list(curated_pdf.groupby("domain")))}
    fits = {
        row[0]: row[1:]
        for row in queries.fit_risk_factor_weights(spark, data_dir).collect()
    }
    assert fits.keys() == {
        scope for scope, pdf in records_by_scope.items() if len(pdf) >= 30
    }
    for scope, fit in fits.items():
        pdf = records_by_scope[scope]
        weights = linear_fit(pdf)
        expected_rmse = rmse(build_design_matrix(pdf) @ weights - pdf[RISK_SCORE])
        assert fit == pytest.approx((len(pdf), *weights, expected_rmse), abs=1e-10)


@pytest.mark.parametrize("copied", [None, "task_repetition_level"])
def test_constant_or_collinear_feature_yields_null_weights(spark, copied):
    rows = []
    for record_id, values in enumerate(np.random.default_rng(0).random((80, 6))):
        fields = dict(zip((RISK_SCORE, *FEATURE_COLUMNS), map(str, values)))
        fields["physical_labor_level"] = fields.get(copied, "0.1")
        rows.append(
            record(record_id, job_role=["Nurse", "Lawyer"][record_id % 2], **fields)
        )
    weights_df = fit_factor_weights(curate(frame(spark, "job_records", rows)))
    assert collect_tuples(weights_df.drop("scope", "row_count")) == [(None,) * 7] * 3


def test_risk_level_model_matches_baseline_and_is_reusable(
    spark, sample_dir, records, tmp_path
):
    model_path = str(tmp_path / "model")
    result = to_pandas_by_record_id(
        queries.predict_risk_level(spark, sample_dir, output=model_path)
    )
    train, held_out = split(records)
    estimates = build_design_matrix(held_out) @ linear_fit(train)
    baseline = pd.cut(
        estimates, [-np.inf, 0.3, 0.7, np.inf], labels=["Low", "Medium", "High"]
    )
    held_out_predictions = result[result.held_out]
    accuracy = (held_out_predictions.predicted_level == held_out.risk_level).mean()
    assert accuracy >= (baseline == held_out.risk_level).mean() - 0.01
    assert held_out_predictions.confidence.mean() == pytest.approx(accuracy, abs=0.05)
    assert result.confidence.between(0, 1).all()
    held_out_rows = collect_dicts(
        read_table(spark, sample_dir, "job_records").where("record_id % 5 = 0")
    )
    held_out_dir = write_tables(tmp_path / "data", job_records=held_out_rows)
    rescored = to_pandas_by_record_id(
        queries.predict_risk_level(spark, held_out_dir, output=model_path)
    )
    assert rescored.confidence.equals(held_out_predictions.confidence)


def test_risk_imputation_fills_missing_scores_and_meets_baseline_rmse(
    spark, sample_dir, records, capsys
):
    result = to_pandas_by_record_id(queries.estimate_missing_risk(spark, sample_dir))
    quarantined = run_reference_sql(sample_dir, "quarantine_job_records").to_pandas()
    missing = result[result.subset == "missing"]
    assert set(missing.index) == set(
        quarantined.record_id[quarantined.failed_rules == RISK_SCORE]
    )
    assert missing.known_score.isna().all()
    assert result.estimated_score.between(0, 1).all()
    train, held_out = split(records)
    held_out_rmse = rmse(
        result.estimated_score[result.subset == "held_out"] - held_out[RISK_SCORE]
    )
    assert (
        held_out_rmse
        <= rmse(
            build_design_matrix(held_out) @ linear_fit(train) - held_out[RISK_SCORE]
        )
        + 1e-9
    )
    assert float(capsys.readouterr().out.split("held_out_rmse=")[1]) == pytest.approx(
        held_out_rmse
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [record(n, automation_risk_score="0.1") for n in (1, 2, 3, 3)]
    rows += [
        record(n, automation_risk_score="0.9", job_role="Lawyer")
        for n in range(-5, 50, 5)
    ]
    input_dir = write_tables(tmp_path, job_records=rows)
    assert set(
        to_pandas_by_record_id(
            queries.predict_risk_level(spark, input_dir)
        ).predicted_level
    ) == {"Low"}
    assert np.allclose(
        to_pandas_by_record_id(
            queries.estimate_missing_risk(spark, input_dir)
        ).estimated_score,
        0.1,
    )
    domains = to_pandas_by_record_id(
        queries.predict_unmapped_domains(spark, input_dir)
    ).predicted_domain
    assert set(domains) == {"Healthcare"}


def test_records_are_scored_with_empty_training_set(spark, tmp_path):
    input_dir = write_tables(tmp_path, job_records=[record(5)])
    assert collect_tuples(queries.estimate_missing_risk(spark, input_dir)) == [
        (5, "held_out", 0.5, 0.5)
    ]
    assert collect_tuples(
        queries.predict_risk_level(spark, input_dir), "predicted_level"
    ) == [("Medium",)]
    assert collect_tuples(
        queries.predict_unmapped_domains(spark, input_dir), "predicted_domain"
    ) == [(None,)]


def test_domain_classifier_outperforms_nearest_centroid_baseline(
    spark, sample_dir, records
):
    result = to_pandas_by_record_id(queries.predict_unmapped_domains(spark, sample_dir))
    train, held_out = split(records[records.domain != "Other"])
    centroids = train.groupby("domain")[FEATURE_COLUMNS].mean()
    baseline = centroids.index[
        distances(held_out[FEATURE_COLUMNS], centroids).argmin(axis=1)
    ]
    accuracy = (
        result.predicted_domain[result.subset == "held_out"] == held_out.domain
    ).mean()
    assert accuracy > (baseline == held_out.domain).mean()
    assert set(result.predicted_domain) <= set(centroids.index)


def test_clusters_converge_with_lower_inertia_than_domain_groups(
    spark, sample_dir, records, tmp_path
):
    result = to_pandas_by_record_id(
        queries.cluster_job_profiles(spark, sample_dir, output=str(tmp_path))
    )
    points = records[FEATURE_COLUMNS]
    labels = result.cluster_id
    centroid_distances = distances(points, points.groupby(labels).mean())
    assert np.allclose(
        result.distance, centroid_distances[np.arange(len(points)), labels]
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.95
    domain_residuals = points - points.groupby(records.domain).transform("mean")
    assert (result.distance**2).sum() <= 0.7 * (domain_residuals**2).to_numpy().sum()
    cluster_sizes = collect_tuples(
        spark.read.parquet(str(tmp_path)), "cluster_id", "records"
    )
    assert cluster_sizes == [
        (cluster_id, (labels == cluster_id).sum()) for cluster_id in range(9)
    ]


@pytest.mark.parametrize("spots", [0, 1, 4, 9, 12])
def test_skewed_input_produces_no_empty_clusters(spark, spots):
    levels = [i / 1000 for i in range(spots)]
    rows = [
        record(n, physical_labor_level=str(v))
        for n, v in enumerate(levels + levels[:1] * 300)
    ]
    assignments_df = cluster_records(curate(frame(spark, "job_records", rows))).members
    assert collect_tuples(assignments_df.select("cluster_id").distinct()) == [
        (n,) for n in range(min(spots, 9))
    ]


def test_kmeans_fits_all_rows_with_bounded_partition_sizes(spark, monkeypatch):
    original_fit, partition_sizes = KMeans.fit, []

    def spy_fit(self, df):
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(self, df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    level = least(col("id"), lit(8)) / 8
    skewed_df = spark.range(2000, numPartitions=1).select(
        *(level.alias(name) for name in FEATURE_COLUMNS)
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "250"}):
        clusters = cluster_records(skewed_df)
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 300
    assert collect_tuples(clusters.profiles, "records") == [(1,)] * 8 + [(1992,)]
