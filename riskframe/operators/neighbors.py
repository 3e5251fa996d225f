"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A bounded random sample of targets serves as pivots, and each target is assigned to the cell of its
nearest pivot. Pivots are targets themselves, so the distance to a point's k-th nearest pivot bounds
its search radius. Each point probes only the cells whose bounding box intersects that radius. See
Cayton, "Accelerating Nearest Neighbor Search on Manycore Systems" (2012).
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, pandas_udf, sqrt, struct, xxhash64

from riskframe.functions.numbers import round_for_comparison
from riskframe.functions.vectors import squared_distance
from riskframe.operators.lookup import lookup_join
from riskframe.operators.ranking import get_top_rows
from riskframe.session import materialize

_MAX_PIVOTS = 8192
_ROWS_PER_BLOCK = 512
# Distances equal to six decimal places count as ties, so pad the search radius to include them.
_TIE_MARGIN = 2e-6


def nearest_neighbors(
    points: DataFrame,
    targets: DataFrame,
    feature_cols: Sequence[str],
    point_id: str,
    target_id: str,
    k: int,
) -> DataFrame:
    """Pair each point with its ``k`` nearest targets by Euclidean distance over ``feature_cols``.

    Both tables must have finite ``feature_cols``, a unique id and no other column names in common.
    The result has their non-feature columns, ``distance`` and ``position``. Ties go to the lower
    target id.
    """
    # Among targets with identical coordinates, only the first k can appear in the result.
    targets = materialize(
        get_top_rows(targets, [target_id], k, by=feature_cols).drop("position")
    )
    pivots = _pick_pivots(targets, feature_cols, target_id, k)
    cells = materialize(
        targets.withColumn("_cell", _nearest_pivot(feature_cols, pivots))
    )
    probes = points.withColumn(
        "_search",
        _search_area(
            feature_cols, pivots, _compute_bounding_boxes(cells, feature_cols), k
        ),
    )
    probes = probes.select(
        *points.columns,
        col("_search.radius").alias("_radius"),
        explode("_search.cells").alias("_cell"),
    )
    target_cols = [f"_target_{name}" for name in feature_cols]
    distance = sqrt(squared_distance(feature_cols, [col(name) for name in target_cols]))
    candidates = (
        lookup_join(
            probes,
            cells.withColumnsRenamed(dict(zip(feature_cols, target_cols))),
            ["_cell"],
        )
        .withColumn("distance", distance)
        .where(col("distance") <= col("_radius"))
        .drop("_cell", "_radius", *feature_cols, *target_cols)
    )
    return get_top_rows(
        candidates, [round_for_comparison("distance"), target_id], k, by=[point_id]
    )


def _pick_pivots(
    targets: DataFrame, feature_cols: Sequence[str], target_id: str, k: int
) -> np.ndarray:
    num_pivots = max(k, min(_MAX_PIVOTS, 4 * math.isqrt(targets.count())))
    rows = (
        targets.orderBy(xxhash64(target_id))
        .limit(num_pivots)
        .select(*feature_cols)
        .collect()
    )
    return np.array(rows, dtype=float).reshape(-1, len(feature_cols))


def _compute_bounding_boxes(
    cells: DataFrame, feature_cols: Sequence[str]
) -> np.ndarray:
    """Return one row per cell: the cell id, the per-feature minimums, then the maximums."""
    rows = (
        cells.groupBy("_cell")
        .agg(*map(F.min, feature_cols), *map(F.max, feature_cols))
        .collect()
    )
    return np.array(rows, dtype=float).reshape(-1, 1 + 2 * len(feature_cols))


def _nearest_pivot(feature_cols: Sequence[str], pivots: np.ndarray) -> Column:
    @pandas_udf("int")
    def nearest_pivot(points: pd.DataFrame) -> pd.Series:
        pivot_ids = [
            _point_to_box_distances(block, pivots, pivots).argmin(axis=1)
            for block in _blocks(points)
        ]
        return pd.Series(np.concatenate(pivot_ids))

    return nearest_pivot(struct(*feature_cols))


def _search_area(
    feature_cols: Sequence[str], pivots: np.ndarray, boxes: np.ndarray, k: int
) -> Column:
    cell_ids = boxes[:, 0].astype(np.int32)
    box_min, box_max = np.hsplit(boxes[:, 1:], 2)

    @pandas_udf("radius double, cells array<int>")
    def search_area(points: pd.DataFrame) -> pd.DataFrame:
        radii, cells = [], []
        for block in _blocks(points):
            nearest_distances = np.sort(
                _point_to_box_distances(block, pivots, pivots), axis=1
            )[:, :k]
            radius = nearest_distances.max(axis=1, initial=0.0) + _TIE_MARGIN
            radii.extend(radius)
            cells.extend(
                cell_ids[in_range]
                for in_range in _point_to_box_distances(block, box_min, box_max)
                <= radius[:, None]
            )
        return pd.DataFrame({"radius": radii, "cells": cells})

    return search_area(struct(*feature_cols))


def _blocks(points: pd.DataFrame) -> Iterator[np.ndarray]:
    matrix = points.to_numpy(dtype=float)
    for start in range(0, len(matrix), _ROWS_PER_BLOCK):
        yield matrix[start : start + _ROWS_PER_BLOCK]


def _point_to_box_distances(
    points: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> np.ndarray:
    """Return the distance from each point to each box. A pivot is passed as a zero-size box."""
    squared_distances = np.zeros((len(points), len(box_min)))
    for axis in range(points.shape[1]):
        values = points[:, [axis]]
        squared_distances += (
            values - np.clip(values, box_min[:, axis], box_max[:, axis])
        ) ** 2
    return np.sqrt(squared_distances)
