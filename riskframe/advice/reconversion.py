"""Career transitions for exposed roles, recommended by the model or derived from the data."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    lower,
    regexp_extract,
    split,
    transform,
)

from riskframe.advice.evidence import is_high_risk, is_low_risk, aggregate_role_risk
from riskframe.advice.parsing import explode_sections
from riskframe.advice.rules import EXPOSED, MOVE_MARKER
from riskframe.columns import FACTOR_PERCENTS
from riskframe.dashboard.means import compute_role_means
from riskframe.functions.text import strip
from riskframe.operators.graph import find_nearest_goal
from riskframe.operators.lookup import lookup_join
from riskframe.operators.neighbors import nearest_neighbors
from riskframe.session import materialize

MOVE_MARKERS = (f"{MOVE_MARKER} :",)
_TARGET_METRICS = {
    "target_risk": "mean_risk",
    "target_salary": "mean_salary",
    "target_training_hours": "mean_training_hours",
}


def extract_role_transitions(
    responses: DataFrame, markers: Sequence[str] = MOVE_MARKERS
) -> DataFrame:
    """Count the ``documents`` that recommend each lowercased ``from_role`` and ``to_role`` pair.

    The target role is all text after the first marker found. ``markers`` match case-insensitively
    and allow any number of spaces before a colon.
    """
    patterns = (
        re.escape(re.sub(" *:", ":", m.lower())).replace(":", " *:") for m in markers
    )
    marker_pattern = "|".join(sorted(patterns, key=len, reverse=True))
    transitions = explode(
        array_distinct(
            transform(
                "entries", lambda entry: _encode_transition(entry, marker_pattern)
            )
        )
    )
    role_pair = split("move", "\n")
    return (
        explode_sections(responses, keep=[])
        .where(col("section") == EXPOSED.name)
        .select(transitions.alias("move"))
        .where(~col("move").startswith("\n") & ~col("move").endswith("\n"))
        .groupBy("move")
        .agg(count("*").alias("documents"))
        .select(
            role_pair[0].alias("from_role"), role_pair[1].alias("to_role"), "documents"
        )
    )


def add_transition_shares(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of all recommendations for its ``from_role``."""
    transitions = materialize(transitions)
    totals = transitions.groupBy("from_role").agg(F.sum("documents").alias("total"))
    share = (col("documents") / col("total")).alias("share")
    return lookup_join(transitions, totals, ["from_role"]).select(
        *transitions.columns, share
    )


def find_shortest_paths_to_low_risk(
    transitions: DataFrame, curated: DataFrame
) -> DataFrame:
    """Find the fewest ``transitions`` from each role to a low-risk role; null if unreachable."""
    edges = materialize(transitions.select("from_role", "to_role").toDF("src", "dst"))
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    low_risk = (
        aggregate_role_risk(curated)
        .where(is_low_risk())
        .select(col("role_key").alias("node"))
    )
    paths = nodes.join(find_nearest_goal(edges, low_risk), "node", "left")
    return paths.withColumnsRenamed({"node": "role_key", "goal": "safe_role"})


def find_nearest_low_risk_roles(curated: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest low-risk roles for each high-risk role by five-factor profile."""
    metric_cols = _TARGET_METRICS.values()
    roles = materialize(
        compute_role_means(curated).select("job_role", *FACTOR_PERCENTS, *metric_cols)
    )
    high_risk = roles.where(is_high_risk()).select("job_role", *FACTOR_PERCENTS)
    low_risk = roles.where(is_low_risk()).toDF(
        "target_role", *FACTOR_PERCENTS, *_TARGET_METRICS
    )
    neighbors = nearest_neighbors(
        high_risk, low_risk, FACTOR_PERCENTS, "job_role", "target_role", k
    )
    return neighbors.select(
        "job_role", "position", "target_role", "distance", *_TARGET_METRICS
    )


def _encode_transition(entry: Column, marker_pattern: str) -> Column:
    """Join both roles with a newline, since ``array_distinct`` hashes strings but not structs."""
    target = regexp_extract(
        lower(entry["advice"]), rf"(?:{marker_pattern})(.*?)\.?\z", 1
    )
    return concat_ws("\n", lower(entry["job_role"]), strip(target))
