"""Language identification with error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword. One logistic classifier over hashed character n-grams predicts each
bit, and loss-weighted decoding (Escalera et al. 2010) picks the nearest codeword. For each
language, a bit is weighted by its classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from riskframe.llm.tasks import ColumnArrays, annotate, sizes_to_offsets, share
from riskframe.llm.words import TokenizedTexts, combine, mix64

UNDETERMINED = "und"
_NGRAM_ORDERS = 4
_FULL_EVIDENCE_CHARS = 100
_MAX_EXHAUSTIVE_LANGUAGES = 6
_CODE_DRAWS = 30
_DOCS_PER_STEP = 16
_MIN_STEPS = 40
_MAX_PASSAGE_WORDS = 24
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits. About ``docs_per_language`` whole texts per language are sampled by hash.

    The sample is partitioned across ``trainers`` tasks, whose weights are averaged.
    """

    docs_per_language: int = 1000
    max_languages: int = 512
    feature_bits: int = 17
    trainers: int = 4


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codes`` (codewords of -1 and 1) and ``trust`` (decoding weights) have one row per language;
    ``weights`` has one row per bit.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return language probabilities as a softmax over the negated weighted codeword losses."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codes > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codes < 0)).T
        # The bits are correlated, so scale by only the number needed to encode the languages.
        independent_bits = max(1.0, math.log2(len(self.languages)))
        odds = np.exp(independent_bits * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_prob_gap: float) -> ColumnArrays:
        """Return each text's predicted language, its probability and an ambiguity flag."""
        has_letters = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        words = _tokenize_letters(texts)
        passages = _PassageFeatures(words, words.offsets, self.weights.shape[1])
        probs = self.decode(passages.margins(self.weights))
        sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))))
        predictions = np.where(
            has_letters, np.array(self.languages, object)[probs.argmax(1)], UNDETERMINED
        )
        return (
            predictions,
            sorted_probs[:, -1] * has_letters,
            has_letters & (sorted_probs[:, -1] - sorted_probs[:, -2] < min_prob_gap),
        )


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    ``doc_id`` is used only for sampling. If no rows are usable, the model has no languages.
    """
    usable = labelled_docs.where(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        usable.groupBy("lang").count().limit(config.max_languages + 1).collect()
    )
    if len(doc_counts) > config.max_languages:
        raise ValueError(f"There are more than {config.max_languages} languages")
    languages = tuple(sorted(doc_counts))
    codes = generate_codewords(len(languages))
    if not languages:
        return LanguageModel(languages, codes, codes, np.zeros((0, 0)))

    def fit_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        weights, correct_counts = _fit_bit_classifiers(
            texts, labels, codes, 2**config.feature_bits
        )
        columns = list(key), [weights.ravel()], [correct_counts.ravel()]
        return pa.table(columns, names=["trainer", "weights", "right"])

    label = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    text = make_valid_utf8("text").alias("text")
    hashed_docs = usable.select(
        text, label.alias("label"), xxhash64("doc_id", "text").alias("draw")
    )
    doc_count = lit([doc_counts[language] for language in languages])[col("label")]
    sample = hashed_docs.where(
        pmod("draw", doc_count) < config.docs_per_language
    ).distinct()
    fitted = (
        sample.groupBy(pmod(F.hash("draw"), lit(config.trainers)))
        .applyInArrow(
            fit_shard, "trainer int, weights array<float>, right array<double>"
        )
        .toArrow()
        .sort_by("trainer")
    )
    weights = (
        pc.list_flatten(fitted["weights"])
        .to_numpy()
        .reshape(len(fitted), codes.shape[1], -1)
    )
    correct_counts = (
        pc.list_flatten(fitted["right"])
        .to_numpy()
        .reshape(-1, *codes.shape)
        .sum(axis=0)
        + 1
    )
    decoding_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codes, decoding_weights, weights.mean(axis=0))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_prob_gap: float = 0.2
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, its probability ``score`` and ``ambiguous``.

    A text is ambiguous if the top two probabilities differ by less than ``min_prob_gap``. Exact
    ties go to the first language in code-point order. Null texts and texts without letters get
    ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return annotate(
        docs,
        "text",
        lambda texts: broadcast_model.value.predict(texts, min_prob_gap),
        schema,
    )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate an exhaustive code for a few languages, or else the best of several random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            (1, *rest) for rest in product((-1, 1), repeat=max(n_languages - 1, 1))
        ][:-1]
        return np.array(splits).T[:n_languages]
    rng = np.random.default_rng(0)
    balanced_splits = np.resize([-1, 1], n_languages)[:, None].repeat(
        math.ceil(8 * math.log2(n_languages)), 1
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(_CODE_DRAWS))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).folded(r"\pL\pM")


def _fit_bit_classifiers(
    texts: pa.Array, labels: np.ndarray, codes: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Train one classifier per bit with Adagrad, and count its correct predictions per language.

    Predictions are counted before each update. Texts are split into short passages of random
    length, so that the model also learns to classify short texts.
    """
    rng = np.random.default_rng(0)
    weights = np.zeros((codes.shape[1], n_features), np.float32)
    squared_gradient_sum = np.full_like(weights, 0.1)
    correct_counts = np.zeros(codes.shape)
    steps = max(_MIN_STEPS, math.ceil(len(texts) / _DOCS_PER_STEP))
    for batch_rows in np.resize(
        np.arange(len(texts)), (steps, min(_DOCS_PER_STEP, len(texts)))
    ):
        words = _tokenize_letters(texts.take(batch_rows))
        split_points = np.cumsum(
            rng.integers(1, _MAX_PASSAGE_WORDS, len(words.codes), endpoint=True)
        )
        bounds = np.union1d(
            words.offsets, split_points[split_points < len(words.codes)]
        )
        passage_labels = labels[batch_rows][words.owners[bounds[:-1]]]
        passages = _PassageFeatures(words, bounds, n_features)
        signed_margins = passages.margins(weights) * codes[passage_labels]
        np.add.at(correct_counts, passage_labels, signed_margins > 0)
        gradient = passages.gradient(
            codes[passage_labels] * np.exp(-np.logaddexp(0, signed_margins))
        )
        squared_gradient_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights, correct_counts


class _PassageFeatures:
    """Hashed character n-gram features of passages, stored once per distinct word.

    A margin is the mean weight of a passage's n-grams, scaled by the square root of its capped
    length. More text raises confidence, but the cap keeps a long bilingual text ambiguous.
    """

    def __init__(
        self, words: TokenizedTexts, bounds: np.ndarray, n_features: int
    ) -> None:
        self._codes = words.codes
        self._bounds = bounds
        self._features = n_features
        self._sizes = pc.utf8_length(words.vocabulary).to_numpy() + 2
        padded = "".join(
            f" {word} " for word in words.vocabulary.to_numpy(zero_copy_only=False)
        )
        char_hashes = mix64(
            np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        )
        self._starts = sizes_to_offsets(self._sizes)
        remaining_chars = np.repeat(self._starts[1:], self._sizes) - np.arange(
            len(char_hashes)
        )
        # N-grams that cross a word boundary map to feature 0, whose weight is never updated.
        self._grams = np.zeros((_NGRAM_ORDERS, len(char_hashes)), np.intp)
        hashes = np.zeros_like(char_hashes)
        for order, ngrams in enumerate(self._grams):
            hashes = combine(hashes, np.roll(char_hashes, -order))
            ngrams[:] = (hashes & np.uint64(n_features - 1)) * (remaining_chars > order)
        length = np.maximum(
            np.diff(sizes_to_offsets(self._sizes[self._codes])[bounds]), 1
        )
        self._scale = np.sqrt(np.minimum(length, _FULL_EVIDENCE_CHARS)) / length

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute classifier margins, with one row per passage and one column per bit."""
        margins = np.zeros((len(self._scale), len(weights)))
        non_empty = np.flatnonzero(np.diff(self._bounds))
        for bit, bit_weights in enumerate(weights):
            word_scores = np.add.reduceat(
                bit_weights[self._grams].sum(axis=0), self._starts[:-1], dtype=float
            )
            margins[non_empty, bit] = np.add.reduceat(
                word_scores[self._codes], self._bounds[non_empty]
            )
        return margins * self._scale[:, None]

    def gradient(self, margin_gradients: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from the margins to the weights."""
        gradient = np.zeros((margin_gradients.shape[1], self._features), np.float32)
        for bit_gradient, margin_gradient in zip(gradient, margin_gradients.T):
            word_gradients = np.bincount(
                self._codes,
                np.repeat(margin_gradient * self._scale, np.diff(self._bounds)),
            )
            ngram_gradients = np.tile(
                np.repeat(word_gradients, self._sizes), _NGRAM_ORDERS
            )
            bit_gradient[1:] = np.bincount(
                self._grams.ravel(), ngram_gradients, self._features
            )[1:]
        return gradient
