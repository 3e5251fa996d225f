"""Test substring deduplication against brute-force sliding-window counts."""

import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import queries
from riskframe.llm.substrings import RepeatSearchConfig, remove_repeated_spans
from riskframe.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    documents,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples

LETTERS = st.text("abc", max_size=14)


def removed_positions(texts, width):
    def build_windows(words):
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        window for text in texts for window in build_windows(split_words(text))
    )
    return [
        {
            position
            for start, window in enumerate(build_windows(split_words(text)))
            if counts[window] > 1
            for position in range(start, start + width)
        }
        for text in texts
    ]


def kept_text(text, removed):
    return " ".join(
        word
        for position, word in enumerate(split_words(text))
        if position not in removed
    )


def assert_exact_removed_spans(spark, texts, config):
    rows = collect_dicts(remove_repeated_spans(documents(spark, texts), config))
    assert len(rows) == len(texts)
    expected = removed_positions([row["text"] for row in rows], config.min_words)
    for row, removed in zip(rows, expected):
        spans = row["removed_spans"]
        assert {
            position for span in spans for position in range(span["start"], span["end"])
        } == removed
        assert all(span["end"] not in removed for span in spans)
        assert (row["n_words"], row["n_removed"]) == (
            len(split_words(row["text"])),
            len(removed),
        )
        assert row["kept_text"] == kept_text(row["text"], removed)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(LETTERS, st.integers(1, 2)), max_size=4),
    LETTERS,
    st.integers(1, 3),
)
def test_matching_statistics_are_the_longest_frequent_suffixes(
    passages, text, min_count
):
    def count_occurrences(substring):
        return sum(
            n
            for passage, n in passages
            for start in range(14)
            if passage.startswith(substring, start)
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) >= min_count
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages, min_count).matching_statistics(text) == expected


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(8, 3, shard_words=40, broadcast_shards=0, max_variants=2),
        RepeatSearchConfig(8, 3, shard_words=40, broadcast_shards=3),
    ],
    ids=["crowded anchors", "broadcast shards"],
)
def test_random_repeats_from_small_vocabulary_match_brute_force(spark, rng, search):
    texts = [
        " ".join(random_words(rng, rng.randrange(60), vocabulary=3)) for _ in range(120)
    ]
    assert_exact_removed_spans(spark, texts, search)


def test_handles_length_threshold_intra_document_repeats_and_edge_cases(spark, rng):
    below_threshold, at_threshold, repeated_words = (
        random_words(rng, length) for length in (34, 35, 40)
    )
    texts = [
        " ".join(
            [
                *random_words(rng, rng.randrange(30)),
                *shared,
                *random_words(rng, rng.randrange(30)),
            ]
        )
        for shared in (below_threshold, below_threshold, at_threshold, at_threshold)
    ]
    texts += [
        "\n".join(repeated_words) + " between\t" + "  ".join(repeated_words),
        "a " * 35,
        "b " * 36,
    ]
    duplicate_text, unique_text, null_id_text = (
        " ".join(random_words(rng, 50)) for _ in range(3)
    )
    edge_case_id_rows = [
        (99, duplicate_text),
        (99, duplicate_text),
        (99, unique_text),
        (None, null_id_text),
        (None, texts[2]),
    ]
    assert_exact_removed_spans(
        spark, [*texts, *EDGE_CASE_TEXTS, *edge_case_id_rows], RepeatSearchConfig()
    )


def test_empty_table_and_clashing_columns(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
    result = remove_repeated_spans(
        with_clashing_columns(documents(spark, ["a b"]), "N_WORDS")
    )
    assert collect_tuples(result, "n_words", "kept_text") == [(2, "a b")]
    assert_other_columns_preserved(result)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    removed_per_doc = removed_positions(sample_texts.values(), 35)
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(removed),
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for (doc_id, text), removed in zip(sample_texts.items(), removed_per_doc)
        for deduplicated_text in [kept_text(text, removed)]
    ]
    assert collect_tuples(queries.repeated_passages(spark, sample_dir)) == sorted(
        expected
    )
