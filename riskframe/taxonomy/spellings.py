"""Cluster spelling variants of job titles so that typos do not split a title's metrics."""

from collections.abc import Iterator
from hashlib import blake2b
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
)

from riskframe.analytics.breakdowns import aggregate_risk_totals
from riskframe.functions.aggregates import pooled_mean
from riskframe.operators.graph import connected_components
from riskframe.operators.lookup import lookup_join
from riskframe.session import materialize

_DIGEST_BYTES = 16
_PATTERNS_PER_BATCH = 50_000


def cluster_spellings(curated_df: DataFrame) -> DataFrame:
    """Cluster lowercased titles into connected components, linking titles at edit distance 1.

    Each title gets its cluster's most frequent spelling as ``canonical_role``, along with the
    cluster's row count and mean risk.
    """
    titles_df = aggregate_risk_totals(curated_df, lower("job_role").alias("role_key"))
    titles_df = materialize(titles_df.withColumn("node", monotonically_increasing_id()))
    members_df = titles_df.join(
        connected_components(build_one_edit_edges(titles_df)), "node", "left"
    )
    members_df = materialize(
        members_df.withColumn("component", coalesce("component", "node"))
    )
    clusters_df = members_df.groupBy("component").agg(
        min_by("role_key", struct(-col("row_count"), "role_key")).alias(
            "canonical_role"
        ),
        F.sum("row_count").alias("cluster_rows"),
        pooled_mean("risk_total").alias("cluster_mean_risk"),
    )
    return lookup_join(members_df, clusters_df, ["component"]).drop(
        "component", "node", "risk_total"
    )


def build_one_edit_edges(titles_df: DataFrame) -> DataFrame:
    """Build edges between ``node`` ids that connect all ``role_key`` values at edit distance 1.

    A title yields one wildcard pattern per position where a character could be replaced or
    inserted: ``cat`` gives ``?at``, ``?cat``, ``c?t``, ``c?at`` and so on. Two titles share a
    pattern if and only if they are one edit apart. Linking each title to the pattern's minimum id
    connects them without generating all pairs. A pattern matches at most one title per character
    of the alphabet, plus one.
    """
    patterns_df = titles_df.select("node", "role_key").mapInArrow(
        _hash_edit_patterns, "node long, pattern binary"
    )
    min_node = F.min("node").over(Window.partitionBy("pattern"))
    edges_df = patterns_df.select(col("node").alias("src"), min_node.alias("dst"))
    return edges_df.where(col("src") != col("dst"))


def _hash_edit_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each pattern to 128 bits from its prefix and suffix digests, in linear time per title."""
    patterns = (
        (node, blake2b(prefix + suffix, digest_size=_DIGEST_BYTES).digest())
        for batch in batches
        for node, title in zip(batch["node"].to_pylist(), batch["role_key"].to_pylist())
        for prefixes, suffixes in [
            (_prefix_digests(title), _prefix_digests(title[::-1])[::-1])
        ]
        for prefix, suffix in chain(
            zip(prefixes, suffixes), zip(prefixes, suffixes[1:])
        )
    )
    for rows in batched(patterns, _PATTERNS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], ["node", "pattern"]
        )


def _prefix_digests(text: str) -> list[bytes]:
    hasher = blake2b(digest_size=_DIGEST_BYTES)
    digests = [hasher.digest()]
    for character in text:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests
