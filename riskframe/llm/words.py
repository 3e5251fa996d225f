"""Vectorized word tokenization into flat arrays, and 64-bit n-gram hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskframe.llm.tasks import sizes_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text ``i``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace, treating null texts as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        encoded = (
            tokens if is_nonempty.all() else tokens.filter(is_nonempty)
        ).dictionary_encode()
        offsets = sizes_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def folded(self, char_class: str) -> Self:
        """Lowercase the words and split on characters outside the regex class ``char_class``."""
        lowercased = pc.utf8_lower(self.vocabulary)
        parts = self.of(
            pc.replace_substring_regex(lowercased, f"[^{char_class}]+", " ")
        )
        sizes = parts.counts[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], sizes)]
        return type(self)(
            parts.vocabulary, codes, sizes_to_offsets(sizes)[self.offsets]
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches and processes."""
        return hash_strings(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values within each text."""
        return np.diff(sizes_to_offsets(values)[self.offsets])

    def joined(self, positions: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at ``positions`` into space-separated strings of ``sizes`` words each."""
        words = self.vocabulary.cast(pa.string()).take(self.codes[positions])
        return pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words), " "
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that is true inside any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(left * _GOLDEN_GAMMA + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` values."""
    return sliding_reduce(hashes, width, combine)


def sliding_reduce(values: np.ndarray, width: int, reducer: np.ufunc) -> np.ndarray:
    """Reduce each window of ``width`` values by merging overlapping halves in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
