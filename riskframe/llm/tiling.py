"""Greedy string tiling with running Karp-Rabin matching (Wise 1993), on arrays of token hashes."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x100000001B3
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A contiguous span of tokens shared by a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked tokens, down to ``min_length``.

    Ties are broken by earliest start in the pattern, then in the text. The longest match length is
    found by binary search, which avoids enumerating every match in repetitive sequences.
    """
    left = _UnmarkedTokens(pattern, text)
    right = _UnmarkedTokens(text, pattern)

    def has_no_match(length: int) -> bool:
        return not np.isin(left.windows(length)[1], right.windows(length)[1]).any()

    tiles: list[Tile] = []
    lengths = range(min_length, min(len(pattern), len(text)) + 1)
    while lengths and not has_no_match(min_length):
        length = lengths[bisect_left(lengths, True, key=has_no_match) - 1]
        text_starts, text_hashes = right.windows(length)
        for start, pattern_hash in zip(*left.windows(length)):
            span = pattern[start : start + length]
            if left.is_free(start, length):
                for pos in text_starts[text_hashes == pattern_hash]:
                    if (
                        right.is_free(pos, length)
                        and (text[pos : pos + length] == span).all()
                    ):
                        left.mark(start, length)
                        right.mark(pos, length)
                        tiles.append(Tile(int(start), int(pos), length))
                        break
        lengths = range(min_length, length)
    return tiles


class _UnmarkedTokens:
    """Tracks which tokens can still be tiled, with prefix sums for Karp-Rabin hashes."""

    def __init__(self, tokens: np.ndarray, other_tokens: np.ndarray) -> None:
        self._free = np.isin(tokens, other_tokens)
        self._places = np.flatnonzero(self._free)
        powers = np.cumprod(np.full(len(self._places), _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(self._places), _HASH_BASE_INVERSE, np.uint64)
        )
        self._sums = np.append(np.uint64(0), np.cumsum(tokens[self._places] * powers))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every window of ``length`` unmarked tokens."""
        unmarked = np.flatnonzero(self._free[self._places])
        last = unmarked[length - 1 :]
        first = unmarked[: len(last)]
        first = first[self._places[last] - self._places[first] == length - 1]
        hashes = (self._sums[first + length] - self._sums[first]) * self._inverses[
            first
        ]
        return self._places[first], hashes

    def is_free(self, start: int, length: int) -> bool:
        """Return whether a span is unmarked.

        Checking the endpoints is enough because no existing tile is shorter than the span.
        """
        return self._free[start] and self._free[start + length - 1]

    def mark(self, start: int, length: int) -> None:
        self._free[start : start + length] = False
