"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

Implements FAST-MCD (Rousseeuw and Van Driessen 1999) on slices of bounded size. Several initial
subsets are tried on one slice of each group. The best estimate is then refined with concentration
steps (C-steps) over all slices until every determinant has converged. In each C-step, a slice
aggregates the moments of its points by distance bin. These histograms are additive across slices,
so the moments of the nearest points can be computed without a sort.

Moments are stored as the matrix sum of ``outer(z, z)`` for ``z = (1, *point)``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    flatten,
    pmod,
    sort_array,
    sqrt,
    xxhash64,
)

from riskframe.llm.tasks import map_rows
from riskframe.operators.lookup import lookup_join
from riskframe.session import ScratchTables, materialize

_BINS = 128
_BINS_PER_OCTAVE = 16
_NUM_STARTS = 6
_TOLERANCE = 0.01
_REWEIGHT_QUANTILE = 0.975


@dataclass(frozen=True)
class McdEstimator:
    """MCD estimator whose raw estimate uses a ``support`` fraction of each group's points.

    ``noise`` holds a standard deviation per coordinate, whose square is added to the diagonal of
    the scatter matrix. This keeps the matrix non-singular when most points are identical, as in
    the regularised MCD of Boudt et al.
    """

    noise: Sequence[float]
    support: float = 0.7
    min_points: int = 50
    slice_points: int = 2048

    def __post_init__(self) -> None:
        if self.slice_points < 100:
            raise ValueError(
                "A slice needs at least 100 points to start an estimate from"
            )

    def start(self, points: np.ndarray) -> np.ndarray:
        """Return the moments of the best subset found from median and random initialisations."""
        rows = _add_intercept(points)
        support_size = math.ceil(self.support * len(points))
        random_subsets = np.random.default_rng(0).integers(
            len(rows), size=(_NUM_STARTS, rows.shape[1])
        )
        dist_to_median = (((points - np.median(points, axis=0)) / self.noise) ** 2).sum(
            axis=1
        )
        candidates = []
        for subset in (np.argsort(dist_to_median)[:support_size], *random_subsets):
            moments = rows[subset].T @ rows[subset]
            objective = math.inf
            while True:
                nearest = rows[
                    np.argpartition(self.distances(points, moments), support_size - 1)[
                        :support_size
                    ]
                ]
                moments = nearest.T @ nearest
                prev_objective = objective
                if (
                    prev_objective - (objective := self.log_determinant(moments))
                    < _TOLERANCE
                ):
                    break
            candidates.append(moments)
        return min(candidates, key=self.log_determinant)

    def histogram(self, points: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Bin the points by distance from an estimate and return the moments of each bin."""
        bins = np.minimum(
            _distance_to_bin(self.distances(points, moments)), _BINS - 1
        ).astype(int)
        rows = _add_intercept(points)
        products = (rows[:, :, None] * rows[:, None, :]).reshape(len(rows), -1)
        return np.stack(
            [np.bincount(bins, column, _BINS) for column in products.T], axis=1
        )

    def concentrated(self, histogram: np.ndarray) -> np.ndarray:
        """Return the moments of the nearest ``support`` fraction, prorating the boundary bin."""
        counts = histogram[:, 0]
        remaining = math.ceil(self.support * round(counts.sum())) - (
            np.cumsum(counts) - counts
        )
        return np.clip(remaining / np.maximum(counts, 1), 0, 1) @ histogram

    def reweighted(self, histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the final centre and whitening matrix from the inliers of the raw estimate."""
        bin_weights = np.clip(
            _distance_to_bin(self._reweight_limit) - np.arange(_BINS), 0, 1
        )
        return self._shape(
            bin_weights @ histogram, self._consistency[_REWEIGHT_QUANTILE]
        )

    def distances(self, points: np.ndarray, moments: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distances from a raw estimate."""
        center, whitening = self._shape(moments, self._consistency[self.support])
        return (((points - center) @ whitening.T) ** 2).sum(axis=1)

    def log_determinant(self, moments: np.ndarray) -> float:
        """Return the log-determinant of the scatter matrix, which the raw estimate minimises."""
        _, whitening = self._shape(moments, self._consistency[self.support])
        return float(-2 * np.log(np.diag(whitening)).sum())

    def _shape(
        self, moments: np.ndarray, factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        sums = np.reshape(moments, (len(self.noise) + 1, -1))
        center = sums[0, 1:] / sums[0, 0]
        covariance = sums[1:, 1:] / sums[0, 0] - np.outer(center, center)
        scatter = factor * covariance + np.diag(np.square(self.noise))
        return center, np.linalg.inv(np.linalg.cholesky(scatter))

    @cached_property
    def _reweight_limit(self) -> float:
        return chi_square_quantile(_REWEIGHT_QUANTILE, len(self.noise))

    @cached_property
    def _consistency(self) -> dict[float, float]:
        """Consistency factors for the covariance of a trimmed normal sample, by fraction kept."""
        n_features = len(self.noise)
        return {
            fraction: fraction
            / _chi_square_cdf(chi_square_quantile(fraction, n_features), n_features + 2)
            for fraction in (self.support, _REWEIGHT_QUANTILE)
        }


def fit_groups(points: DataFrame, estimator: McdEstimator) -> DataFrame:
    """Estimate ``center`` and ``whitening`` for each ``group`` from its finite ``vector`` values.

    Vectors are deduplicated so that repeated values cannot dominate the estimate. Groups with fewer
    than ``min_points`` distinct vectors are omitted.
    """
    n_features = len(estimator.noise)

    def init_models(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for group, flat_points in rows:
            yield [
                (
                    group,
                    estimator.start(np.reshape(flat_points, (-1, n_features))).ravel(),
                )
            ]

    def compute_histograms(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for group, flat_points, moments in rows:
            histogram = estimator.histogram(
                np.reshape(flat_points, (-1, n_features)), moments
            )
            yield [(group, moments, histogram.ravel())]

    def run_c_step(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
        for group, prev_moments, flat_histogram in rows:
            histogram = np.reshape(flat_histogram, (_BINS, -1))
            moments = estimator.concentrated(histogram)
            gain = estimator.log_determinant(prev_moments) - estimator.log_determinant(
                moments
            )
            center, whitening = estimator.reweighted(histogram)
            improved = gain >= _TOLERANCE
            next_moments = moments.tolist() if improved else prev_moments
            yield [(group, next_moments, improved, center, whitening.ravel())]

    raw_schema = "group string, moments array<double>"
    model_schema = (
        f"{raw_schema}, moving boolean, center array<double>, whitening array<double>"
    )
    histogram_sum = vector_to_array(Summarizer.sum(array_to_vector(col("histogram"))))
    with ScratchTables(points.sparkSession, "mcd") as tables:
        slices = _partition_vectors(points, estimator, tables)
        first_slices = slices.where("slice = 0").select("group", "points")
        models = tables.store(map_rows(first_slices, init_models, raw_schema))
        while True:
            joined = slices.join(models, "group").select("group", "points", "moments")
            histograms = map_rows(
                joined, compute_histograms, f"{raw_schema}, histogram array<double>"
            )
            summed = histograms.groupBy("group", "moments").agg(
                histogram_sum.alias("histogram")
            )
            models = tables.replace(models, map_rows(summed, run_c_step, model_schema))
            if models.where("moving").isEmpty():
                return materialize(models.select("group", "center", "whitening"))


def mahalanobis(
    vector: Column, center: Column, whitening: Column, n_features: int
) -> Column:
    """Return the Mahalanobis distance from ``center``. ``whitening`` must be lower triangular."""
    offsets = [vector[column] - center[column] for column in range(n_features)]
    whitened = (
        sum(
            whitening[row * n_features + column] * offsets[column]
            for column in range(row + 1)
        )
        for row in range(n_features)
    )
    return sqrt(sum(F.pow(value, 2) for value in whitened))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF from the series expansion of the incomplete gamma function."""
    half = value / 2
    powers = (dof / 2 + term for term in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def _partition_vectors(
    points: DataFrame, estimator: McdEstimator, tables: ScratchTables
) -> DataFrame:
    """Hash-partition each group's distinct vectors into flat arrays of about ``slice_points``."""
    points = tables.store(points.select("group", "vector").distinct())
    group_sizes = (
        points.groupBy("group").count().where(col("count") >= estimator.min_points)
    )
    slice_id = pmod(xxhash64("vector"), ceil(col("count") / estimator.slice_points))
    grouped = lookup_join(points, group_sizes, ["group"]).groupBy(
        "group", slice_id.alias("slice")
    )
    flat_points = flatten(sort_array(collect_list("vector"))).alias("points")
    return tables.replace(points, grouped.agg(flat_points))


def _add_intercept(points: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(points)), points])


def _distance_to_bin(squared_distance: np.ndarray | float) -> np.ndarray:
    return _BINS_PER_OCTAVE * np.log2(1 + squared_distance)
