"""Domain classification from work profile and salary. The job title is never used as a feature."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit

from riskframe.columns import FACTOR_SCORES, SALARY
from riskframe.functions.vectors import argmin, weighted_sum
from riskframe.learning.moments import (
    invert_covariance,
    compute_group_moments,
    pool_moments,
    within_covariance,
)

FEATURES = (*FACTOR_SCORES, SALARY)

# Regularization: this fraction of each feature's total variance is added to its within-domain
# variance, so a feature that is constant within every domain can still separate them.
_SHRINKAGE = 1e-3


@dataclass(frozen=True)
class DomainModel:
    """Linear discriminant analysis model. ``scores`` maps each domain to (weights, intercept)."""

    scores: dict[str, tuple[list[float], float]]

    @classmethod
    def fit(cls, records: DataFrame) -> Self:
        """Fit the model in one pass over records labeled with a ``domain``."""
        domain_moments = compute_group_moments(records, "domain", FEATURES)
        if not domain_moments:
            return cls({})
        total_variance = np.diag(
            np.diag(pool_moments(domain_moments.values()).covariance)
        )
        precision, _ = invert_covariance(
            within_covariance(domain_moments.values()) + _SHRINKAGE * total_variance
        )
        scores = {}
        for domain, (row_count, mean, _) in domain_moments.items():
            weights = precision @ mean
            scores[domain] = weights.tolist(), float(
                np.log(row_count) - weights @ mean / 2
            )
        return cls(scores)

    def predict(self) -> Column:
        """Predict the most likely domain among those seen in training; null if there were none."""
        if not self.scores:
            return lit(None).cast("string")
        costs = [
            -weighted_sum(FEATURES, *coefficients)
            for coefficients in self.scores.values()
        ]
        return get(lit(list(self.scores)), argmin(costs))
