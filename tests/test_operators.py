"""Test the generic operators against naive Python implementations on small, skewed inputs."""

import math
import random
from itertools import accumulate, combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, zeroifnull

from riskframe.operators import graph
from riskframe.operators.asof import asof_join
from riskframe.operators.lookup import lookup_join, salted_join
from riskframe.operators.neighbors import nearest_neighbors
from riskframe.operators.ordered import OrderedGroups
from riskframe.operators.rows import create_local_df
from riskframe.session import ScratchTables, session_settings, ensure_shared_folder
from riskframe.sources import files
from tests.support import collect_tuples


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def skewed_facts(spark):
    """Return 3,000 rows, a third with key 0 and a third with a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 500)
    return spark.range(3000, numPartitions=24).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(spark, either_size, skewed_facts, how):
    lookup_df = spark.range(300).select(
        (col("id") % 250).alias("key"), col("id").alias("value")
    )
    expected = collect_tuples(skewed_facts.join(lookup_df, "key", how))
    assert (
        collect_tuples(lookup_join(skewed_facts, lookup_df, ["key"], how)) == expected
    )


def test_salting_distributes_hot_and_null_keys(spark, as_if_huge, skewed_facts):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = salted_join(
            skewed_facts, spark.range(500).toDF("key"), ["key"], "left"
        )
        partition_sizes = joined_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 500


def test_ordered_groups_carry_values_across_slice_boundaries(spark, either_size, rng):
    groups = {
        key: [rng.choice([None, None, None, rng.randrange(9)]) for _ in range(size)]
        for key, size in {"a": 3, "hot": 200, "i": 1, "warm": 90}.items()
    }
    groups["sparse"] = [1, *[None] * 300, 2]
    rows = [
        (key, i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    expected = []
    for key, values in groups.items():
        for i, total in enumerate(accumulate(value or 0 for value in values)):
            prev_value = next((v for v in reversed(values[:i]) if v is not None), None)
            next_value = next((v for v in values[i + 1 :] if v is not None), None)
            expected.append((key, i, total, prev_value, next_value))
    value = col("value")
    result_df = (
        OrderedGroups.of(
            create_local_df(spark, rows, "key string, at int, value int"), ["at"], "key"
        )
        .with_running_total("total", zeroifnull(value))
        .with_previous("before", value)
        .with_next("after", value)
        .rows()
    )
    assert collect_tuples(result_df.drop("value")) == sorted(expected)


@pytest.mark.parametrize("history", [20, 400])
def test_asof_join_selects_latest_change_at_or_before_fact_time(
    spark, either_size, rng, history
):
    change_times = rng.sample(range(50, 500), history)
    changes = [("hot", time, f"v{time}") for time in change_times] + [
        ("cold", 100, None)
    ]
    facts = [
        (rng.choice(["hot", "cold", "none"]), rng.randrange(500)) for _ in range(200)
    ]
    facts += [("hot", change_times[0])] * 100

    def get_value_as_of(key, time):
        candidates = [
            (since, value) for k, since, value in changes if k == key and since <= time
        ]
        return max(candidates)[1] if candidates else None

    result_df = asof_join(
        create_local_df(spark, facts, "key string, time int"),
        create_local_df(spark, changes, "key string, since int, value string"),
        "key",
        fact_time="time",
        change_time="since",
    )
    assert collect_tuples(result_df) == sorted(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


def test_connected_components_handles_long_chains_and_stars(spark, either_size, rng):
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        (-1, -1),
    ]
    result_df = graph.connected_components(
        create_local_df(spark, edges, "src bigint, dst bigint")
    )
    expected = [
        (node, min(comp)) for comp in (chain, star, pair) for node in sorted(comp)[1:]
    ]
    assert collect_tuples(result_df) == sorted(expected)


def test_connected_components_deduplicates_nodes_across_tasks(spark, as_if_huge):
    clique_df = create_local_df(
        spark, combinations(range(60), 2), "src bigint, dst bigint"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"}
    ):
        assert collect_tuples(graph.connected_components(clique_df)) == [
            (node, 0) for node in range(1, 60)
        ]


@pytest.fixture
def stored_tables(monkeypatch):
    store_spy = Mock(wraps=ScratchTables.store)
    monkeypatch.setattr(ScratchTables, "store", lambda *args: store_spy(*args))
    return store_spy


def test_shortest_paths_are_exact_and_converge_quickly_on_chains(
    spark, rng, stored_tables
):
    chain = [f"n{node_id}" for node_id in rng.sample(range(1000), 300)]
    branches = [
        ("fork", chain[100]),
        ("fork", chain[200]),
        ("tie", "goal"),
        ("tie", chain[-1]),
    ]
    dead_ends = [
        ("x", "y"),
        ("y", "x"),
        ("y", "y"),
        ("goal", "x"),
        (chain[-1], chain[0]),
    ]
    edges_df = create_local_df(
        spark, [*pairwise(chain), *branches, *dead_ends], "src string, dst string"
    )
    goals_df = create_local_df(spark, [[chain[-1]], ["goal"]], "node string")

    expected = [(node, 299 - i, chain[-1]) for i, node in enumerate(chain)]
    expected += [("fork", 100, chain[-1]), ("tie", 1, "goal"), ("goal", 0, "goal")]
    assert collect_tuples(graph.find_nearest_goal(edges_df, goals_df)) == sorted(
        expected
    )
    assert stored_tables.call_count < 40


def test_dead_ends_do_not_slow_convergence_or_leak_scratch_tables(spark, stored_tables):
    chain = [f"n{node_id:03}" for node_id in range(200)]
    branches = [
        edge
        for node in chain
        for edge in [(node, f"a{node}"), (f"a{node}", f"b{node}"), (f"c{node}", node)]
    ]
    edges_df = create_local_df(
        spark, [*pairwise(chain), *branches], "src string, dst string"
    )
    routes_df = graph.find_nearest_goal(
        edges_df, create_local_df(spark, [[chain[-1]]], "node string")
    )

    expected = [(node, 199 - i, chain[-1]) for i, node in enumerate(chain)]
    expected += [(f"c{node}", hops + 1, goal) for node, hops, goal in expected]
    assert collect_tuples(routes_df) == sorted(expected)
    assert stored_tables.call_count < 40
    assert files.list_names(spark, f"{ensure_shared_folder(spark)}/routes-*") == []


def test_scratch_tables_are_deleted_on_exit_except_results(spark):
    def count_stored_tables():
        return len(files.list_names(spark, f"{ensure_shared_folder(spark)}/trial-*"))

    with ScratchTables(spark, "trial") as tables:
        first_df = tables.store(spark.range(5))
        second_df = tables.replace(first_df, first_df.where("id > 1"))
        result_df = tables.result(second_df.where("id > 3"))
        assert count_stored_tables() == 2
    assert count_stored_tables() == 1
    assert collect_tuples(result_df) == [(4,)]


@pytest.mark.parametrize("target_count", [0, 2, 900])
def test_nearest_neighbors_are_exact(spark, either_size, rng, target_count):
    def sample_coords(low, high):
        return [float(rng.randrange(low, high)) for _ in range(3)]

    points = [(point_id, *sample_coords(-5, 40)) for point_id in range(120)]
    # A coarse grid produces many distance ties, and a third of the targets share coordinates.
    targets = [
        (n, *(sample_coords(0, 12) if n % 3 else sample_coords(6, 7)))
        for n in range(target_count)
    ]
    expected = [
        (point[0], rank, target[0])
        for point in points
        for rank, target in enumerate(
            sorted(
                targets, key=lambda t: (round(math.dist(point[1:], t[1:]), 6), t[0])
            )[:3],
            1,
        )
    ]
    result_df = nearest_neighbors(
        create_local_df(spark, points, "point int, x double, y double, z double"),
        create_local_df(spark, targets, "target int, x double, y double, z double"),
        ["x", "y", "z"],
        "point",
        "target",
        k=3,
    )
    assert collect_tuples(result_df, "point", "position", "target") == expected
