"""Check queries with no SQL equivalent against brute-force Python on the reference curated records."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean, pstdev

import pytest

from riskframe.advice.queries import reconversion_routes, reconversion_targets
from riskframe.analytics.distributions import PERCENTILES, DISTRIBUTION_MEASURES
from riskframe.analytics.queries import (
    approx_distinct_coverage,
    approx_measure_quantiles,
)
from riskframe.columns import FACTOR_PERCENTS, RISK, SALARY, TRAINING_HOURS
from riskframe.curation.spec import TAXONOMY, invert_taxonomy
from riskframe.dashboard.queries import sample_dashboard_extract
from riskframe.generation.queries import dry_run_generation
from riskframe.plans.queries import refresh_raw_to_advice
from riskframe.sources.record_files import read_curated
from riskframe.taxonomy.queries import cluster_role_spellings, unmapped_role_suggestions
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def curated(data_dir):
    return run_reference_sql(data_dir, "curated_records").to_pylist()


def group_by_keys(rows, *key_funcs):
    """Group rows by key, adding each row to one group per key function."""
    groups = defaultdict(list)
    for row in rows:
        for key_func in key_funcs:
            groups[key_func(row)].append(row)
    return groups


def role_key(row):
    return row["job_role"].lower()


def mean(rows, column=RISK):
    values = [row[column] for row in rows if row[column] is not None]
    return fmean(values) if values else None


def edit_distance(left, right, max_distance):
    """Return the Levenshtein distance if at most ``max_distance``, else any value above that limit."""
    if max(abs(len(left) - len(right)), len(set(left) - set(right))) > max_distance:
        return max_distance + 1
    previous = range(len(right) + 1)
    for i, a in enumerate(left, start=1):
        current = [i]
        for j, b in enumerate(right):
            current.append(
                min(current[j] + 1, previous[j + 1] + 1, previous[j] + (a != b))
            )
        if min(current) > max_distance:
            return max_distance + 1
        previous = current
    return previous[-1]


def test_suggests_nearest_known_role(spark, data_dir, curated):
    domain_by_role = invert_taxonomy(TAXONOMY)
    expected = []
    for title, rows in group_by_keys(curated, role_key).items():
        distance, role = min(
            (edit_distance(title, role, 2), role) for role in domain_by_role
        )
        suggestion = (
            (role, domain_by_role[role], distance)
            if distance <= 2
            else (None, None, None)
        )
        if distance:
            expected.append((title, len(rows), *suggestion))
    assert collect_tuples(unmapped_role_suggestions(spark, data_dir)) == sorted(
        expected
    )


def test_spelling_clusters_are_connected_components(spark, data_dir, curated):
    rows_by_title = group_by_keys(curated, role_key)
    clusters = []
    for title in rows_by_title:
        connected = [
            c for c in clusters if any(edit_distance(title, t, 1) <= 1 for t in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {title}.union(*connected)
        ]
    expected = []
    for cluster in clusters:
        rows = [row for title in cluster for row in rows_by_title[title]]
        cluster_summary = {
            "canonical_role": min(
                cluster, key=lambda title: (-len(rows_by_title[title]), title)
            ),
            "cluster_rows": len(rows),
            "cluster_mean_risk": mean(rows),
        }
        expected += [
            {"role_key": t, "row_count": len(rows_by_title[t]), **cluster_summary}
            for t in cluster
        ]
    assert_same_rows(collect_dicts(cluster_role_spellings(spark, data_dir)), expected)


def test_reconversion_routes_are_shortest_paths(spark, data_dir, curated):
    edges = run_reference_sql(data_dir, "advised_reconversion_moves").to_pylist()
    outgoing_edges = group_by_keys(edges, lambda edge: edge["from_role"])
    low_risk_roles = {
        key
        for key, rows in group_by_keys(curated, role_key).items()
        if round(mean(rows), 6) <= 30
    }

    def find_shortest_route(role):
        visited, frontier, hops = {role}, {role}, 0
        while frontier and not frontier & low_risk_roles:
            frontier = {
                edge["to_role"] for node in frontier for edge in outgoing_edges[node]
            } - visited
            visited, hops = visited | frontier, hops + 1
        return (
            (role, hops, min(frontier & low_risk_roles))
            if frontier
            else (role, None, None)
        )

    roles = {edge[endpoint] for edge in edges for endpoint in ("from_role", "to_role")}
    assert collect_tuples(reconversion_routes(spark, data_dir)) == sorted(
        map(find_shortest_route, roles)
    )


def test_reconversion_targets_are_nearest_low_risk_roles(spark, data_dir, curated):
    rows_by_role = group_by_keys(curated, lambda row: row["job_role"])
    risks = {role: round(mean(rows), 6) for role, rows in rows_by_role.items()}
    profiles = {
        role: [mean(rows, c) for c in FACTOR_PERCENTS]
        for role, rows in rows_by_role.items()
    }
    expected = []
    for role in (role for role in rows_by_role if risks[role] > 70):
        distances = {
            t: math.dist(profiles[role], profiles[t])
            for t in rows_by_role
            if risks[t] <= 30
        }
        nearest = sorted(
            distances, key=lambda target: (round(distances[target], 6), target)
        )[:3]
        expected += [
            {
                "job_role": role,
                "position": position,
                "target_role": target,
                "distance": distances[target],
                "target_risk": mean(rows_by_role[target]),
                "target_salary": mean(rows_by_role[target], SALARY),
                "target_training_hours": mean(rows_by_role[target], TRAINING_HOURS),
            }
            for position, target in enumerate(nearest, start=1)
        ]
    assert_same_rows(collect_dicts(reconversion_targets(spark, data_dir)), expected)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, curated):
    rows_by_scope = group_by_keys(curated, lambda row: row["domain"]) | {"all": curated}
    results = collect_dicts(approx_measure_quantiles(spark, data_dir))
    assert len(results) == len(rows_by_scope) * len(DISTRIBUTION_MEASURES) * len(
        PERCENTILES
    )
    for result in results:
        raw_values = (row[result["measure"]] for row in rows_by_scope[result["scope"]])
        values = sorted(value for value in raw_values if value is not None)
        estimate = result["estimate"]
        assert result["value_count"] == len(values)
        assert estimate in (values or [None])
        assert 100 * bisect_right(values, estimate) >= (
            result["percentile"] - 0.5
        ) * len(values)
        assert 100 * bisect_left(values, estimate) <= (
            result["percentile"] + 0.5
        ) * len(values)


def test_distinct_counts_are_within_five_percent(spark, data_dir, curated):
    groups = group_by_keys(
        curated,
        lambda row: (row["industry"], f"{row['received_at']:%Y-%m}"),
        lambda row: (row["industry"], "all"),
    )
    results = collect_dicts(approx_distinct_coverage(spark, data_dir))
    assert len(results) == len(groups)
    for result in results:
        rows = groups[result["industry"], result["period"]]
        assert result["row_count"] == len(rows)
        for estimate_col, source_col in (
            ("distinct_jobs", "job_id"),
            ("distinct_roles", "job_role"),
        ):
            exact_count = len({row[source_col] for row in rows} - {None})
            assert result[estimate_col] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_extract_represents_every_stratum(spark, data_dir, curated, tmp_path):
    def get_stratum(row):
        return row["domain"], row["risk_level"]

    records_by_id = {row["record_id"]: row for row in curated}
    sampled_rows = collect_dicts(
        sample_dashboard_extract(spark, data_dir, output=str(tmp_path))
    )
    samples = group_by_keys(sampled_rows, get_stratum)
    strata = group_by_keys(records_by_id.values(), get_stratum)
    assert samples.keys() == strata.keys()
    for key, population in strata.items():
        sample = sorted(samples[key], key=lambda row: row["record_id"])
        assert [row["draw_no"] for row in sample] == list(
            range(1, min(len(population), 100) + 1)
        )
        assert sum(row["weight"] for row in sample) == pytest.approx(len(population))
        stddev = pstdev(row[RISK] for row in population)
        assert mean(sample) == pytest.approx(mean(population), abs=stddev / 2 + 1e-9)
    assert len(list(tmp_path.glob("*.csv"))) == 1
    written_rows = collect_dicts(
        read_curated(spark, str(tmp_path)).drop("draw_no", "weight")
    )
    assert_same_rows(
        written_rows,
        [records_by_id[key] for key in {row["record_id"] for row in sampled_rows}],
    )


def test_refresh_lists_highest_and_lowest_risk_roles_with_stats(
    spark, data_dir, curated
):
    rows_by_role = group_by_keys(curated, lambda row: row["job_role"])
    highest = sorted(curated, key=lambda row: (-row[RISK], row["record_id"]))[:6]
    lowest = sorted(curated, key=lambda row: (row[RISK], row["record_id"]))[:6]
    titles = [row["job_role"].strip() for row in highest + lowest]
    expected = [
        {
            "section": "Personnes exposées",
            "item_no": item_no,
            "job_role": title,
            "advice": "à revoir",
            "role_rows": len(rows_by_role[title]),
            "role_mean_risk": mean(rows_by_role[title]),
        }
        for item_no, title in enumerate(titles, start=1)
    ]
    assert_same_rows(collect_dicts(refresh_raw_to_advice(spark, data_dir)), expected)


def test_dry_run_generates_response_for_every_group(spark, data_dir, curated):
    expected = []
    for group_key, rows in group_by_keys(
        curated, lambda row: (row["domain"], row["industry"])
    ).items():
        highest = sorted(rows, key=lambda row: (-row[RISK], row["record_id"]))[:6]
        lowest = sorted(rows, key=lambda row: (row[RISK], row["record_id"]))[:6]
        advice = "".join(f"\n{row['job_role']} : à revoir" for row in highest + lowest)
        expected.append((*group_key, "stand-in", f"1. Personnes exposées{advice}"))
    assert collect_tuples(dry_run_generation(spark, data_dir)) == sorted(expected)
