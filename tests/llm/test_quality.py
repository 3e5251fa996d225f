"""Test text statistics against a Python reference and robust estimates against known distributions."""

from collections import Counter

import numpy as np
import pytest

from riskframe.llm import mcd, queries
from riskframe.llm.quality import assess_quality
from riskframe.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_other_columns_preserved,
    make_full_documents,
    make_language_generator,
    random_words,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_dicts, collect_tuples

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_figures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_computes_statistics_for_edge_case_rows(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\na\n a\n \n \na\r\n<b> & c|",
        " ".join(random_words(rng, 99, vocabulary=2)),
    ]
    rows = [(i % 4 or None, text, None, None) for i, text in enumerate(texts * 2)]
    result = assess_quality(
        with_clashing_columns(make_full_documents(spark, rows), "kept", "n_words")
    )
    assert collect_tuples(result, *BASE_COLUMNS) == sorted(map(base_figures, texts * 2))
    assert all(row["kept"] != row["base_failed"] for row in collect_dicts(result))
    assert_other_columns_preserved(result)
    assert assess_quality(make_full_documents(spark, [])).count() == 0


@pytest.mark.parametrize("slice_points", [100, 10_000])
def test_mcd_is_robust_to_25_percent_outliers_and_many_duplicates(spark, slice_points):
    generator = np.random.default_rng(5)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = generator.multivariate_normal([1, 2], covariance, 3000)
    points = np.vstack(
        [inliers, generator.normal([5, -1], 0.2, (1000, 2)), np.full((3000, 2), 9)]
    )
    rows = [("wide", point) for point in points.tolist()] + [("tiny", [0.0, 0.0])]
    points_df = create_local_df(spark, rows, "group string, vector array<double>")
    (model,) = collect_dicts(
        mcd.fit_groups(
            points_df, mcd.McdEstimator((0.01, 0.01), slice_points=slice_points)
        )
    )
    whitening = np.reshape(model["whitening"], (2, 2))
    assert model["center"] == pytest.approx([1, 2], abs=0.1)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.2)


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-3)
    assert mcd.chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_detects_outliers_per_source(spark, either_size, rng):
    generate_text = make_language_generator("plain")
    make_plain, make_uppercase = (lambda: generate_text(rng, rng.randint(60, 200))), (
        lambda: make_plain().upper()
    )
    outliers = [
        (make_uppercase, "books"),
        (make_plain, "telegrams"),
        (lambda: make_plain().replace(" ", " | "), "new"),
    ]
    outliers.append(
        (lambda: " ".join(f"{word} " * 5 for word in make_plain().split()), "books")
    )
    inliers = [
        (make_plain, "new"),
        *[(make_plain, "books")] * 300,
        *[(make_uppercase, "telegrams")] * 70,
    ]
    rows = [
        (doc_id, make_text(), "xx", source)
        for doc_id, (make_text, source) in enumerate(outliers + inliers)
    ]
    result = assess_quality(make_full_documents(spark, rows))
    assert collect_tuples(result.where("not kept"), "doc_id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_query_matches_reference_statistics_and_agrees_with_labels(
    spark, sample_dir, sample_texts
):
    result = queries.document_quality(spark, sample_dir)
    expected = sorted(
        (doc_id, *base_figures(text)) for doc_id, text in sample_texts.items()
    )
    assert collect_tuples(result, "doc_id", *BASE_COLUMNS) == expected
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labelled_predictions = collect_tuples(
        result.where("not base_failed").join(labels, "doc_id"), "quality", "kept"
    )
    assert np.mean([is_kept for label, is_kept in labelled_predictions if label]) > 0.95
    assert (
        np.mean([is_kept == bool(label) for label, is_kept in labelled_predictions])
        > 0.9
    )
