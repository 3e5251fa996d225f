"""Test the Hamming join and near-duplicate clustering against brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from riskframe.llm import hamming, queries
from riskframe.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_components,
)
from riskframe.llm.shingles import ShingleSets
from riskframe.operators.rows import create_local_df
from riskframe.session import ScratchTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_tuples


def shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        " ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_clusters(texts_by_id):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((component[left], component[right]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["the", "of"])
    return " ".join(words)


def test_signatures_within_radius_share_an_index_key():
    index = hamming.MultiIndex(chunks=3, chunk_symbols=3, chunk_errors=1)
    error_patterns = np.array(
        [[n >> bit & 1 for bit in range(9)] for n in range(2**9)], np.uint16
    )
    keys = index.keys(error_patterns)
    has_shared_key = (keys == keys[0]).any(axis=1)
    assert has_shared_key[error_patterns.sum(axis=1) <= index.radius].all()
    assert not has_shared_key[error_patterns.sum(axis=1) == index.radius + 1].all()


def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, rng):
    index = hamming.MultiIndex(chunks=3, chunk_symbols=4, chunk_errors=1)
    rows = [
        (item_id, [rng.randrange(3) if item_id % 3 else 0 for _ in range(12)])
        for item_id in range(90)
    ]
    expected = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(rows, 2)
        if sum(a != b for a, b in zip(left, right)) <= index.radius
    ]
    signatures_df = create_local_df(spark, rows, "id bigint, signature array<smallint>")
    assert (
        collect_tuples(hamming.hamming_join(signatures_df, index, block_items=7))
        == expected
    )


def test_tiling_cost_is_linear_in_merged_cluster_size(spark):
    in_large_cluster = col("id") < 3000
    items = spark.range(3002).select(
        "id",
        when(in_large_cluster, 0).otherwise(col("id")).alias("group"),
        in_large_cluster.cast("int").alias("rank"),
        lit(1 / 64).alias("load"),
    )
    with ScratchTables(spark, "trial") as tables:
        tiles = hamming.build_covering_tiles(
            items.select("id", lit(1).alias("key")), items, tables
        )
        tile_sizes = [row["count"] for row in tiles.groupBy("tile").count().collect()]
    assert max(tile_sizes) < 128
    assert sum(tile_sizes) < 3200


def test_signature_agreement_estimates_jaccard_similarity(rng):
    texts = [random_words(rng, 404) for _ in range(200)]
    pairs = [" ".join(words[:size]) for words in texts for size in (404, 304)]
    signatures = ShingleSets.of(pa.array(pairs), 5).signatures(240, 16)
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(60, abs=2)
    assert distances.std() == pytest.approx((240 * 0.25 * 0.75) ** 0.5, abs=1)


def test_dense_clusters_chains_threshold_ties_and_edge_cases_match_brute_force(
    spark, either_size, rng
):
    base, chain, boilerplate, borderline = (
        random_words(rng, length) for length in (80, 400, 40, 105)
    )
    texts = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(90)]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 300, 13)]
    texts += [
        " ".join(boilerplate + random_words(rng, rng.randrange(30))) for _ in range(30)
    ]
    texts += [
        " ".join(borderline[:104]),
        " ".join(borderline[:79]),
        " ".join(borderline[26:]),
    ]
    texts += ["Été a b", "été a b", "Été  A\nB", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = find_duplicate_components(
        documents(spark, list(texts_by_id.items())), SimilarityConfig(block_items=8)
    )
    assert collect_tuples(result) == brute_force_clusters(texts_by_id)


def test_handles_edge_case_ids_and_clashing_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "c"),
        (3, "d"),
        (None, "a b"),
        (4, None),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "kept", "digest")
    )
    assert collect_tuples(result, "doc_id") == [(None,), (1,), (3,), (4,)]
    assert_other_columns_preserved(result)


def test_empty_table(spark):
    assert find_duplicate_components(documents(spark, [])).count() == 0


def test_rejects_threshold_beyond_index_radius():
    with pytest.raises(ValueError, match="radius"):
        SimilarityConfig(min_percent=50)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_tuples(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force_clusters(sample_texts)
