"""Document quality filters: two fixed rules and robust outlier detection by language and source."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    col,
    greatest,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
    zeroifnull,
)

from riskframe.llm import mcd
from riskframe.llm.tasks import (
    ColumnArrays,
    annotate,
    unique_column_name,
    with_struct_fields,
)
from riskframe.llm.words import (
    TokenizedTexts,
    combine,
    coverage_mask,
    run_starts,
    window_hashes,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.rows import union_all
from riskframe.session import materialize, materialize_table

_REPEAT_WORDS = 8
_NUM_GROUP_LEVELS = 3
_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_non_letters",
    "n_capitals",
    "n_echoes",
)
# Ratio features, each mapped to the standard deviation tolerated in any source after the arcsine
# transform. Document length is excluded because it does not indicate poor quality by itself.
_RATIO_NOISE = {
    ("n_symbols", "word_chars"): 0.035,
    ("n_non_letters", "word_chars"): 0.06,
    ("n_capitals", "word_chars"): 0.05,
    ("n_dup_lines", "n_lines"): 0.15,
    ("n_repeat_words", "n_words"): 0.15,
    ("n_echoes", "n_words"): 0.1,
}
_WORD_LENGTH_NOISE = 0.08


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``confidence`` is the inlier fraction for normally distributed data."""

    min_words: int = 20
    max_repeat_percent: int = 30
    confidence: float = 0.999
    estimator: mcd.McdEstimator = mcd.McdEstimator(
        (_WORD_LENGTH_NOISE, *_RATIO_NOISE.values())
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Replace ``text`` with statistics and quality flags, using baselines fitted on all ``docs``.

    The texts are read once. See ``add_text_statistics`` and ``apply_quality_rules`` for the columns.
    """
    statistics = materialize_table(add_text_statistics(docs).drop("text"))
    return apply_quality_rules(statistics, fit_baselines(statistics, rules), rules)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add count columns computed over each full text. All are zero for null or blank texts.

    ``n_words`` counts words separated by ASCII whitespace, and ``word_chars`` their code points.
    Of those code points, ``n_symbols`` are in ``#*$%&|<>``, ``n_non_letters`` are not letters and
    ``n_capitals`` are uppercase. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that
    duplicate an earlier line. ``n_repeat_words`` counts words in an 8-gram that occurs more than
    once in the text, and ``n_echoes`` counts words equal to the preceding word.
    """
    return annotate(
        docs,
        "text",
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in _STATISTICS),
    )


def fit_baselines(
    statistics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit an MCD baseline per ``lang`` and ``source``.

    A language-level or corpus-level fallback is fitted only if one of its groups is too small. All
    documents that pass the fixed rules are used. Null is treated as a separate language or source.
    """
    groups_col = unique_column_name(statistics, "groups")
    keyed_stats = statistics.withColumn(groups_col, _group_keys())
    pending_groups = keyed_stats.select(groups_col).distinct()
    baselines = []
    for level in range(_NUM_GROUP_LEVELS):
        group = col(groups_col)[level].alias("group")
        points = keyed_stats.where(~_fails_base_rules(rules)).select(
            group, _feature_vector().alias("vector")
        )
        if baselines:
            points = lookup_join(
                points, pending_groups.select(group).distinct(), ["group"]
            )
        baselines.append(mcd.fit_groups(points, rules.estimator))
        unmatched = pending_groups.select(groups_col, group).join(
            baselines[-1], "group", "left_anti"
        )
        if (pending_groups := materialize(unmatched.select(groups_col))).isEmpty():
            break
    return union_all(baselines)


def apply_quality_rules(
    statistics: DataFrame, baselines: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed`` (too short or repetitive), the Mahalanobis ``distance`` and ``kept``.

    A source with too few documents for its own baseline falls back to the language baseline, then
    to the corpus baseline. If none exists, the distance is null and only the fixed rules apply.
    """
    n_features = len(rules.estimator.noise)
    groups_col = unique_column_name(statistics, "groups")
    baseline_col = unique_column_name(statistics, "norm")
    keyed_stats = statistics.withColumn(groups_col, _group_keys())
    distinct_groups = keyed_stats.select(groups_col).distinct()
    candidates = distinct_groups.select(
        groups_col, posexplode(groups_col).alias("at", "group")
    )
    most_specific = min_by(struct("center", "whitening"), "at").alias(baseline_col)
    group_baselines = (
        candidates.join(baselines, "group").groupBy(groups_col).agg(most_specific)
    )
    distance = mcd.mahalanobis(
        _feature_vector(),
        col(baseline_col)["center"],
        col(baseline_col)["whitening"],
        n_features,
    )
    scored = with_struct_fields(
        lookup_join(keyed_stats, group_baselines, [groups_col], "left"),
        struct(
            _fails_base_rules(rules).alias("base_failed"), distance.alias("distance")
        ),
    )
    is_inlier = (
        zeroifnull("distance")
        <= mcd.chi_square_quantile(rules.confidence, n_features) ** 0.5
    )
    return scored.drop(groups_col, baseline_col).withColumn(
        "kept", ~col("base_failed") & is_inlier
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (col("n_words") < rules.min_words) | is_repetitive


def _group_keys() -> Column:
    """Return a document's group keys, ordered from most specific to corpus-wide."""
    return array(to_json(array("lang", "source")), to_json(array("lang")), lit("[]"))


def _feature_vector() -> Column:
    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    ratio_features = (asin(sqrt(ratio(*pair))) for pair in _RATIO_NOISE)
    return array(log1p(ratio("word_chars", "n_words")), *ratio_features)


def _compute_statistics(texts: pa.Array) -> ColumnArrays:
    words = TokenizedTexts.of(texts)

    def count_chars(exclude_pattern: str) -> np.ndarray:
        stripped = pc.replace_substring_regex(words.vocabulary, exclude_pattern, "")
        return words.totals(pc.utf8_length(stripped).to_numpy()[words.codes])

    word_chars = words.totals(pc.utf8_length(words.vocabulary).to_numpy()[words.codes])
    n_lines, n_distinct_lines = _count_lines(texts)
    return (
        words.counts,
        word_chars,
        count_chars(r"[^#*$%&|<>]+"),
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
        word_chars - count_chars(r"[^\pL\pM]+"),
        count_chars(r"\P{Lu}+"),
        words.totals(~run_starts(words.codes, words.owners)),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(non_blank).to_numpy()
    codes = lines.flatten().filter(non_blank).dictionary_encode().indices.to_numpy()
    distinct_line_text_indices = np.unique(text_indices << 32 | codes) >> 32
    return np.bincount(text_indices, None, len(texts)), np.bincount(
        distinct_line_text_indices, None, len(texts)
    )


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WORDS)
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_WORDS)[starts]
    ngram_hashes = combine(ngram_hashes, words.owners[starts].astype(np.uint64))
    order = np.argsort(ngram_hashes)
    is_run_start = run_starts(ngram_hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    return words.totals(
        coverage_mask(repeat_starts, repeat_starts + _REPEAT_WORDS, len(words.codes))
    )
