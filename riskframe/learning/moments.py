"""Means and covariances for fitting linear models in closed form.

A single aggregation computes them for all groups at once, whereas an iterative trainer would
need many passes per group.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop, var_pop

# Eigenvalues of the correlation matrix below this relative tolerance are treated as zero.
_RANK_TOLERANCE = 1e-11
_NEGLIGIBLE_SPREAD = 1e-12


class Moments(NamedTuple):
    """The row count, column means and population covariance matrix of a set of rows."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_group_moments(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[str, Moments]:
    """Compute the moments of non-null ``columns`` per low-cardinality ``key``, such as domain."""
    pairs = combinations_with_replacement(columns, 2)
    summaries = df.groupBy(key).agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(var_pop(a) if a == b else covar_pop(a, b) for a, b in pairs)),
    )
    return {
        group: Moments(
            row_count, np.array(mean), _symmetric_from_triangle(triangle, len(columns))
        )
        for group, row_count, mean, triangle in sorted(summaries.collect())
    }


def within_covariance(groups: Iterable[Moments]) -> np.ndarray:
    """Return the pooled within-group covariance, weighted by row count."""
    row_counts, _, covariances = zip(*groups)
    return np.average(covariances, axis=0, weights=row_counts)


def pool_moments(groups: Iterable[Moments]) -> Moments:
    """Combine per-group moments into overall moments."""
    groups = list(groups)
    row_counts, means, _ = zip(*groups)
    mean = np.average(means, axis=0, weights=row_counts)
    between = np.average(
        [np.outer(m - mean, m - mean) for m in means], axis=0, weights=row_counts
    )
    return Moments(sum(row_counts), mean, within_covariance(groups) + between)


def invert_covariance(covariance: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return a pseudo-inverse and whether the matrix has full rank.

    Columns are standardised before inverting, so their units do not affect the rank cutoff.
    """
    stddev = np.sqrt(np.diag(covariance))
    scale = np.divide(
        1.0, stddev, out=np.zeros_like(stddev), where=stddev > _NEGLIGIBLE_SPREAD
    )
    scale_matrix = np.outer(scale, scale)
    correlation = covariance * scale_matrix
    rank = np.linalg.matrix_rank(correlation, rtol=_RANK_TOLERANCE, hermitian=True)
    inverse = (
        np.linalg.pinv(correlation, rtol=_RANK_TOLERANCE, hermitian=True) * scale_matrix
    )
    return inverse, bool(rank == len(covariance))


def _symmetric_from_triangle(triangle: Sequence[float], size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T
