"""Connected components and shortest paths over edge lists with ``src`` and ``dst`` columns.

Both algorithms iterate to convergence and store the intermediate results they still need as tables
in the shared folder. Checkpointing would preserve the optimizer's size estimate, which is squared
by every self-join until query planning alone takes minutes.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from riskframe.operators.lookup import lookup_join, rows_per_task
from riskframe.operators.rows import union_all
from riskframe.session import ScratchTables, materialize

_STEPS_BEFORE_SHORTCUTS = 6
_FRONTIERS_BEFORE_COMPACTION = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the minimum bigint id in its connected component.

    The minimum node of each component is omitted. Each task contracts its own edges locally. If the
    edge count exceeds the per-task limit, contraction alternates with the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never
    increase the edge count and shorten long chains geometrically.
    """
    chunk_size = rows_per_task(edges.sparkSession)
    with ScratchTables(edges.sparkSession, "components") as scratch:
        edges = scratch.store(edges.select("src", "dst"))
        if edges.count() <= chunk_size:
            return materialize(
                _contract_locally(edges.coalesce(1), chunk_size).toDF(
                    "node", "component"
                )
            )
        next_edges = edges
        while True:
            edges = scratch.replace(
                edges, _contract_locally(next_edges.distinct(), chunk_size)
            )
            if _is_star_forest(edges):
                return materialize(edges.distinct().toDF("node", "component"))
            edges = scratch.replace(edges, _large_star(edges))
            next_edges = _small_star(edges)


def find_nearest_goal(edges: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the nearest ``goal`` for each ``node``, with the hop count in ``moves``.

    ``goals`` has one row per goal in its ``node`` column. Ties go to the lowest goal, and nodes that
    cannot reach a goal are omitted. This is a multi-source breadth-first search backwards from the
    goals, where each iteration writes only the routes it improved. In long searches, each node also
    gets one forward and one backward shortcut that double in length every iteration (pointer
    jumping). A chain of n edges then takes about log n iterations, even with incoming or dead-end
    branches.
    """
    with ScratchTables(edges.sparkSession, "routes") as scratch:
        edges = edges.where(col("src") != col("dst"))
        edges = scratch.store(
            edges.select("src", "dst", _path_length_literal(1).alias("length"))
        )
        initial_route = struct(
            _path_length_literal(0).alias("moves"), col("node").alias("goal")
        )
        frontiers = [scratch.store(goals.select("node", initial_route.alias("route")))]
        for step in count():
            routes = union_all(frontiers)
            if frontiers[-1].isEmpty():
                break
            candidates = _extend_routes(frontiers[-1], edges)
            if step == _STEPS_BEFORE_SHORTCUTS:
                shortcuts = scratch.store(_build_initial_shortcuts(edges, routes))
            elif step > _STEPS_BEFORE_SHORTCUTS:
                shortcuts = scratch.replace(shortcuts, _double_shortcuts(shortcuts))
                candidates = candidates.union(_extend_routes(routes, shortcuts))
            frontier = scratch.store(_filter_improved_routes(candidates, routes))
            if len(frontiers) == _FRONTIERS_BEFORE_COMPACTION:
                compacted = scratch.store(_select_shortest_routes(routes))
                scratch.drop(*frontiers)
                frontiers = [compacted]
            frontiers.append(frontier)
        hop_count = col("route.moves").cast("int").alias("moves")
        return materialize(
            _select_shortest_routes(routes).select("node", hop_count, "route.goal")
        )


def _contract_locally(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Connect each node directly to its component's minimum node within each chunk of a partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()]))
            if sum(pairs.shape[1] for pairs in buffer) > chunk_size:
                yield _build_star_edges(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(np.hstack(buffer))

    return edges.mapInArrow(contract_partition, "src bigint, dst bigint")


def _build_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    endpoints = endpoints.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        [nodes[is_non_root], nodes[root][is_non_root]], names=["src", "dst"]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select("dst", "src"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one neighbour."""
    bounds = (
        _symmetrize_edges(edges)
        .groupBy("src")
        .agg(F.min("dst").alias("lo"), F.max("dst").alias("hi"))
    )
    return bounds.where((col("lo") < col("src")) & (col("lo") != col("hi"))).isEmpty()


def _with_lowest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("src").agg(
        F.min(least("src", "dst")).alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["src"])


def _large_star(edges: DataFrame) -> DataFrame:
    ascending_edges = _with_lowest_neighbour(_symmetrize_edges(edges)).where(
        col("dst") > col("src")
    )
    return ascending_edges.select(col("dst").alias("src"), col("lowest").alias("dst"))


def _small_star(descending_edges: DataFrame) -> DataFrame:
    new_src = when(col("dst") == col("lowest"), col("src")).otherwise(col("dst"))
    return _with_lowest_neighbour(descending_edges).select(
        new_src.alias("src"), col("lowest").alias("dst")
    )


def _path_length_literal(hop_count: int) -> Column:
    return lit(hop_count).cast("bigint")


def _extend_routes(routes: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each route backwards along every incoming edge of its node.

    Both join inputs are read directly from tables, so adaptive query execution can split the skewed
    partition of a high-degree node.
    """
    extended_route = col("route").withField("moves", col("route.moves") + col("length"))
    return edges.join(routes, col("dst") == col("node")).select(
        col("src").alias("node"), extended_route.alias("route")
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node").agg(F.min("route").alias("route"))


def _filter_improved_routes(candidates: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each node's best candidate route if it improves on all of the node's known routes."""
    is_dominated = (col("reached") == col("node")) & (col("known") <= col("route"))
    return _select_shortest_routes(candidates).join(
        routes.toDF("reached", "known"), is_dominated, "left_anti"
    )


def _build_initial_shortcuts(edges: DataFrame, routes: DataFrame) -> DataFrame:
    """Select one outgoing and one incoming edge per node, excluding dead ends and source nodes."""
    eligible_dst = (
        edges.select("src").union(routes.select("node")).toDF("dst").distinct()
    )
    eligible_src = edges.select("dst").toDF("src").distinct()
    interior_edges = edges.join(eligible_dst, "dst", "left_semi").join(
        eligible_src, "src", "left_semi"
    )
    forward = interior_edges.groupBy("src").agg(
        F.min("dst").alias("dst"), lit(True).alias("onwards")
    )
    backward = interior_edges.groupBy("dst").agg(
        F.min("src").alias("src"), lit(False).alias("onwards")
    )
    return forward.unionByName(backward).withColumn("length", _path_length_literal(1))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    first = shortcuts.withColumnsRenamed({"dst": "via", "length": "head"})
    second = shortcuts.withColumnsRenamed({"src": "via", "length": "tail"})
    length = (col("head") + col("tail")).alias("length")
    doubled = first.join(second, ["via", "onwards"]).select(
        "src", "dst", "onwards", length
    )
    # Limit the length, or shortcuts around a cycle would keep doubling until they overflow.
    return doubled.where(col("length") < 2**31)
