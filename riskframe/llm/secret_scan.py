"""Secret detection using regex rules and a character-level Markov classifier for random tokens.

Two character trigram models are trained on labelled tokens, one on random strings and one on
ordinary identifiers. Their log-likelihood ratio distinguishes keys from long identifiers, which
entropy alone cannot do.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, when, xxhash64

from riskframe.llm.spans import rewrite
from riskframe.llm.tasks import (
    ColumnArrays,
    annotate,
    flat_map,
    sizes_to_offsets,
    share,
)
from riskframe.llm.words import concat_ranges

RANDOM_KIND = "random"
REDACTED = "<SECRET>"


class SecretRule(NamedTuple):
    """A regex rule that requires at least ``min_length`` characters in capture group ``group``."""

    kind: str
    pattern: str
    group: int
    min_length: int


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 0, 32),
)

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_SYMBOLS = len(_ALPHABET) + 1
_SYMBOL_OF_BYTE = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_BACKOFF_WEIGHT = 40.0
_PLAIN_WORD = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z][a-z]++(?![A-Z0-9+/])")

# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in source code identifiers, to supplement corpora that contain little code.
_CODE_WORDS = """
    abstract access account adapter add address application argument array async attribute auth
    background base batch block buffer build byte cache callback change check child class client
    close code collection column command config connection context control convert copy count create
    current data debug default delete description directory display document download element empty
    enable error event exception execute export factory field file filter find format frame function
    get global group handler header helper image import index input instance interface item job json
    key label layout length library limit list load local lock log manager map max memory message
    method module name network next node number object offset option output package parameter parse
    path policy private process property provider public query queue read record reference register
    remove request resource response result schema search server service session set size source
    start status storage stream string system table target task test thread time type update user
    util valid value variable version view window with work write zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """A token classifier whose ``log_ratio`` stores log P(random) - log P(ordinary) per trigram.

    A token of at least ``min_length`` characters is flagged if its total ratio reaches ``min_ratio``
    and its mean reaches ``min_ratio_per_char``. Tokens without letters are skipped as numeric.
    """

    log_ratio: np.ndarray
    min_length: int = 16
    min_ratio: float = 16.0
    min_ratio_per_char: float = 0.8

    def ratios(self, tokens: Sequence[str]) -> np.ndarray:
        """Return the log-likelihood ratio of each token, in nats."""
        trigram_ids, lengths = _encode_trigrams(tokens)
        token_indices = np.repeat(np.arange(len(tokens)), lengths)
        return np.bincount(token_indices, self.log_ratio[trigram_ids], len(tokens))

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's secrets as ``(kind, start, end)``, sorted by start and then by rule."""
        texts = texts.fill_null("")
        strings = texts.to_pylist()
        spans_by_row = _find_base_spans(texts, strings)
        pattern = re.compile(f"[{re.escape(_ALPHABET)}]{{{self.min_length},}}={{0,2}}")
        matches = [
            (row, match)
            for row, text in enumerate(strings)
            for match in pattern.finditer(text)
        ]
        tokens = [match[0].rstrip("=") for _, match in matches]
        thresholds = np.maximum(
            self.min_ratio, self.min_ratio_per_char * np.array([*map(len, tokens)])
        )
        rule_spans = [
            {(start, end) for _, start, end in spans} for spans in spans_by_row
        ]
        for index in np.flatnonzero(self.ratios(tokens) >= thresholds):
            row, match = matches[index]
            if match.span() not in rule_spans[row] and any(map(str.isalpha, match[0])):
                spans_by_row[row].append((RANDOM_KIND, *match.span()))
        return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def train_secret_model(samples_df: DataFrame) -> SecretModel:
    """Fit both Markov models on the ``token`` and ``is_random`` columns, ignoring rows with nulls."""

    def count_trigrams(batch: pa.RecordBatch) -> ColumnArrays:
        trigram_ids, lengths = _encode_trigrams(batch["token"].to_pylist())
        labels = np.repeat(batch["is_random"].to_numpy(zero_copy_only=False), lengths)
        batch_counts = np.bincount(
            trigram_ids + labels * _SYMBOLS**3, np.repeat(batch["count"], lengths)
        )
        return np.flatnonzero(batch_counts), batch_counts[batch_counts > 0].astype(
            np.int64
        )

    labelled_df = samples_df.groupBy("token", "is_random").count().dropna()
    partial_counts_df = flat_map(
        labelled_df, count_trigrams, "cell int, seen bigint", sized_by="token"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["seen"].to_numpy(), 2 * _SYMBOLS**3
    )
    ordinary_logp, random_logp = map(
        _log_probabilities, counts.reshape(2, _SYMBOLS, _SYMBOLS, _SYMBOLS)
    )
    return SecretModel((random_logp - ordinary_logp).astype(np.float32).ravel())


def generate_labelled_samples(
    docs_df: DataFrame, max_docs: int = 1000, n_keys: int = 14_000
) -> DataFrame:
    """Generate labelled training tokens for an unlabelled corpus.

    Positive samples are ``n_keys`` random strings drawn from common key alphabets. Negative samples
    are placeholders such as ``xxxx`` and identifiers in common naming styles, built from programming
    terms, a few abbreviations and the plain words of about ``max_docs`` documents sampled by hash.
    """

    def generate_negative_samples(batch: pa.RecordBatch) -> ColumnArrays:
        identifiers = [
            identifier
            for text in batch["text"].to_pylist()
            for identifier in _generate_identifiers(
                _PLAIN_WORD.findall(text), random.Random(len(text))
            )
        ]
        return identifiers, np.zeros(len(identifiers), bool)

    is_sampled = (
        pmod(xxhash64("doc_id", "text"), lit(max(docs_df.count(), 1))) < max_docs
    )
    sample_df = docs_df.where(is_sampled & isnotnull("text")).select("text").distinct()
    schema = "token string, is_random boolean"

    rng = random.Random(0)
    positives = [
        "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=40)) for _ in range(n_keys)
    ]
    abbreviations = [
        "".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(n_keys // 10)
    ]
    words = rng.choices(_CODE_WORDS, k=2 * n_keys) + abbreviations
    placeholders = [character * 200 for character in _ALPHABET]
    negatives = [
        *_generate_identifiers(rng.sample(words, len(words)), rng),
        *placeholders,
    ]
    table = pa.table(
        [positives + negatives, [True] * n_keys + [False] * len(negatives)],
        ["token", "is_random"],
    )
    synthetic_df = docs_df.sparkSession.createDataFrame(table, schema)
    return flat_map(sample_df, generate_negative_samples, schema).union(synthetic_df)


def scan_secrets(docs_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secret_spans`` and ``redacted_text``, in which secrets are replaced with ``<SECRET>``.

    Each span has a ``kind`` and code point offsets ``start`` and ``end``. The kind comes from
    ``BASE_RULES``, whose matches may overlap, or is ``random`` for other tokens the model flags.
    Null text has no spans and stays null. Rows are scanned independently.
    """
    broadcast_model = share(docs_df.sparkSession, model)
    schema = "secret_spans array<struct<kind: string, start: int, end: int>>"
    scanned_df = annotate(
        docs_df, "text", lambda texts: [broadcast_model.value.spans(texts)], schema
    )
    redacted = rewrite(
        col("text"),
        col("secret_spans"),
        lambda span, length: when(
            length == span["end"] - span["start"], REDACTED
        ).otherwise(""),
    )
    return scanned_df.withColumn("redacted_text", redacted)


def _find_base_spans(
    texts: pa.Array, strings: list[str]
) -> list[list[tuple[str, int, int]]]:
    spans_by_row: list[list[tuple[str, int, int]]] = [[] for _ in strings]
    for rule in BASE_RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (rule.kind, *match.span())
                for match in pattern.finditer(strings[row])
                if len(match[rule.group]) >= rule.min_length
            ]
    return spans_by_row


def _encode_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID of the trigram ending at each character, and the length of each token.

    Symbol 0 represents both start-of-token padding and any character outside the alphabet.
    """
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = ("  " + "  ".join(tokens)).encode("ascii", "replace")
    symbols = _SYMBOL_OF_BYTE[np.frombuffer(data, np.uint8)]
    trigram_ids = (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]
    return (
        trigram_ids[concat_ranges(sizes_to_offsets(lengths + 2)[:-1], lengths)],
        lengths,
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log probabilities, smoothing each n-gram order with the next lower one down to uniform."""
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = ngram_counts.sum(axis=-1, keepdims=True)
        probabilities = (ngram_counts + _BACKOFF_WEIGHT * probabilities) / (
            total + _BACKOFF_WEIGHT
        )
    return np.log(probabilities)


def _generate_identifiers(words: Sequence[str], rng: random.Random) -> Iterator[str]:
    """Join each group of up to four words in a random identifier, path or slug style."""
    for start in range(0, len(words), 4):
        parts = [word.lower() for word in words[start : start + 4]]
        if rng.random() < 0.2:
            parts.insert(
                rng.randint(1, len(parts)), str(rng.randrange(10 ** rng.randint(1, 6)))
            )
        case_fn = rng.choice(
            (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
        )
        yield rng.choice(("", "", "_", "_", "-", "/")).join(map(case_fn, parts))
