"""Linear regression of the risk score on the five factors."""

import json
import math
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, when

from riskframe.columns import FACTOR_SCORES, FACTORS, RISK_SCORE
from riskframe.curation.scoring import classify_level
from riskframe.curation.spec import SCORE_THRESHOLDS
from riskframe.functions.vectors import weighted_sum
from riskframe.learning.moments import (
    Moments,
    invert_covariance,
    compute_group_moments,
    pool_moments,
)
from riskframe.operators.rows import OVERALL, create_local_df
from riskframe.sources import files

_MIN_ERROR = 1e-9


@dataclass(frozen=True)
class RiskModel:
    """An ordinary least-squares model. The defaults describe a uniform prior on the score."""

    intercept: float = 0.5
    weights: tuple[float, ...] = (0.0,) * len(FACTORS)
    rmse: float = math.sqrt(1 / 12)
    unique: bool = False

    @classmethod
    def fit(cls, records: DataFrame) -> Self:
        """Fit the model in one pass on records with a domain, the five factors and a risk score."""
        moments_by_domain = _domain_moments(records)
        return (
            cls.from_moments(pool_moments(moments_by_domain.values()))
            if moments_by_domain
            else cls()
        )

    @classmethod
    def from_moments(cls, moments: Moments) -> Self:
        """Solve the normal equations for the last column; ``unique`` marks a full-rank fit."""
        inverse, is_full_rank = invert_covariance(moments.covariance[:-1, :-1])
        target_covariance = moments.covariance[:-1, -1]
        weights = inverse @ target_covariance
        intercept = moments.mean[-1] - weights @ moments.mean[:-1]
        residual_variance = max(
            0.0, moments.covariance[-1, -1] - weights @ target_covariance
        )
        return cls(
            float(intercept),
            tuple(weights.tolist()),
            math.sqrt(residual_variance),
            is_full_rank,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``, to score without retraining."""
        fields = json.loads(files.read_text(spark, path))
        return cls(**fields | {"weights": tuple(fields["weights"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    def score(self) -> Column:
        """Return the estimated risk score, clipped to [0, 1]."""
        estimate = weighted_sum(FACTOR_SCORES, self.weights, self.intercept)
        return least(greatest(estimate, lit(0.0)), lit(1.0))

    def with_level(
        self, records: DataFrame, thresholds: tuple[float, float] = SCORE_THRESHOLDS
    ) -> DataFrame:
        """Add ``predicted_level`` and its probability, ``confidence``.

        Residuals are assumed to follow a logistic distribution whose standard deviation is the
        model's RMSE, as in an ordered logit model.
        """
        estimate = col("_estimate")
        scale = max(self.rmse, _MIN_ERROR) * math.sqrt(3) / math.pi
        cdf_low, cdf_medium = (
            1 / (1 + exp((estimate - threshold) / scale)) for threshold in thresholds
        )
        confidence = (
            when(estimate <= thresholds[0], cdf_low)
            .when(estimate <= thresholds[1], cdf_medium - cdf_low)
            .otherwise(1 - cdf_medium)
        )
        return (
            records.withColumn("_estimate", self.score())
            .withColumns(
                {
                    "predicted_level": classify_level(estimate, thresholds),
                    "confidence": confidence,
                }
            )
            .drop("_estimate")
        )


def fit_factor_weights(curated: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit factor weights overall and per domain, skipping scopes with under ``min_rows`` rows.

    The coefficients and RMSE are null where the solution is not unique.
    """
    moments_by_scope = _domain_moments(curated)
    if moments_by_scope:
        moments_by_scope[OVERALL] = pool_moments(moments_by_scope.values())
    model_columns = [
        "intercept",
        *(f"{factor.name}_weight" for factor in FACTORS),
        "rmse",
    ]

    def build_row(scope: str, moments: Moments) -> tuple:
        model = RiskModel.from_moments(moments)
        values = (model.intercept, *model.weights, model.rmse)
        return (
            scope,
            moments.rows,
            *(value if model.unique else None for value in values),
        )

    schema = "scope string, row_count bigint, " + ", ".join(
        f"{name} double" for name in model_columns
    )
    rows = (
        build_row(scope, moments)
        for scope, moments in moments_by_scope.items()
        if moments.rows >= min_rows
    )
    return create_local_df(curated.sparkSession, rows, schema)


def _domain_moments(records: DataFrame) -> dict[str, Moments]:
    return compute_group_moments(records, "domain", (*FACTOR_SCORES, RISK_SCORE))
