"""Test greedy string tiling against a naive reference, and detection of reordered or reformatted leaks."""

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.decontamination import OverlapRules, find_overlaps, mark_contaminated
from riskframe.llm.tables import SCHEMAS, read_corpus_table
from riskframe.llm.tiling import find_greedy_tiles
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import collect_dicts, collect_tuples

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def naive_tiles(pattern, text, min_length):
    pattern, text, tiles = [*pattern, "end"], [*text, "stop"], []

    def match_length(left, right):
        return next(
            n for n in range(len(pattern)) if pattern[left + n] != text[right + n]
        )

    while True:
        matches = [
            (a, b, match_length(a, b))
            for a in range(len(pattern))
            for b in range(len(text))
        ]
        left, right, size = max(matches, key=lambda match: match[2])
        if size < min_length:
            return tiles
        tiles.append((left, right, size))
        pattern[left : left + size], text[right : right + size] = ["end"] * size, [
            "stop"
        ] * size


@settings(deadline=None, database=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiles_match_naive_algorithm(pattern, text, min_length):
    tiles = find_greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_length
    )
    assert tiles == naive_tiles(pattern, text, min_length)


def test_tiles_repetitive_sequences_without_enumerating_matches():
    assert find_greedy_tiles(
        np.ones(5000, np.uint64), np.ones(10**6, np.uint64), 4
    ) == [(0, 0, 5000)]


@pytest.mark.parametrize("shard_bytes", [10**6, 200])
def test_detects_reordered_and_reformatted_items(spark, rng, shard_bytes):
    item = random_words(rng, 40)
    other_item = random_words(rng, 20)
    chunk_starts = (30, 10, 35, 0, 20, 5, 25, 15)
    shuffled = [
        word for start in chunk_starts for word in [*item[start : start + 5], "so"]
    ]
    texts = [
        " ".join(random_words(rng, 500) + item + random_words(rng, 500) + other_item),
        " ".join(shuffled),
        "!! — ".join(item).upper(),
        " ".join(item[:20]),
        " ".join(item[:19] * 3),
        " ".join(reversed(item)),
        *EDGE_CASE_TEXTS,
    ]
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, " ".join(other_item)),
        (9, None),
        (10, "one"),
    ]
    benchmark = create_local_df(spark, items, SCHEMAS["benchmark"])
    overlaps = find_overlaps(
        documents(spark, texts), benchmark, OverlapRules(shard_bytes=shard_bytes)
    )
    expected = [(0, 7, 1.0), (0, 8, 1.0), (1, 7, 1.0), (2, 7, 1.0), (3, 7, 0.5)]
    assert collect_tuples(overlaps, "doc_id", "item_id", "coverage") == expected
    assert collect_tuples(overlaps.where("doc_id = 0 and item_id = 7"), "tiles") == [
        ([(0, 500, 40)],)
    ]


def test_handles_edge_case_ids_empty_tables_and_clashing_columns(spark, either_size):
    leaked_text = "what is the capital of nowhere"
    docs = documents(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (1, "fine"),
            (None, leaked_text),
            (None, None),
        ],
    )
    benchmark = create_local_df(spark, [(None, leaked_text)], SCHEMAS["benchmark"])
    marked = mark_contaminated(with_clashing_columns(docs, "coverage"), benchmark)
    expected = [(None, False), ("fine", False), *[(leaked_text, True)] * 3]
    assert collect_tuples(marked, "text", "contaminated") == expected
    assert_other_columns_preserved(marked)
    assert (
        mark_contaminated(docs, benchmark.limit(0)).where("not contaminated").count()
        == 5
    )
    assert mark_contaminated(documents(spark, []), benchmark).count() == 0


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, sample_dir, sample_texts
):
    def normalise(text):
        return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))

    benchmark = read_corpus_table(spark, sample_dir, "benchmark")
    items = [(item_id, normalise(text)) for item_id, text in collect_tuples(benchmark)]
    for row in collect_dicts(queries.benchmark_leaks(spark, sample_dir)):
        text = normalise(sample_texts[row["doc_id"]])
        assert row["item_ids"] == [item_id for item_id, item in items if item in text]
