"""Subword segmentation using single-pass Viterbi decoding over Aho-Corasick matches.

The automaton scans each word once. At each character, its output links list every piece ending
there, longest first, and each piece relaxes the best score at that position.

This is sufficient for unigram models. BPE scores are merge ranks rather than log probabilities, so
the lattice is constrained: a piece may follow another only if applying BPE to their concatenation
yields the same two pieces. Exactly one path satisfies this constraint (Berglund and van der Merwe
2023), and it is the segmentation that the model was trained with.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from math import inf

import numpy as np

_SHARED_PREFIX_CHARS = 24
_MAX_CACHED_PAIRS = 1_000_000


class Segmenter:
    """Finds the best segmentation of words. If ``merges`` is true, scores are BPE merge ranks."""

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores, self._merges = scores, merges
        self._may_follow: dict[str, dict[str, bool]] = {piece: {} for piece in scores}
        self._moves: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in scores}
        self._failures = [0] * len(self._moves)
        # For each state, the longest piece that ends there, with a link to the next shorter one.
        self._outputs: list[tuple | None] = [None] * len(self._moves)
        queue = deque([0])
        while queue:
            state = queue.popleft()
            for char, child in self._moves[state].items():
                if state:
                    self._failures[child] = self._step(self._failures[state], char)
                link = self._outputs[self._failures[child]]
                if piece := piece_by_state.get(child):
                    link = (
                        piece,
                        len(piece),
                        scores[piece],
                        self._may_follow[piece],
                        link,
                    )
                self._outputs[child] = link
                queue.append(child)

    def segment(self, words: Sequence[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word, falling back to a single character where none matches.

        The state at a position depends only on the preceding text, so each word reuses the results
        for the prefix it shares with the previous word. This saves most of the work on sorted input.
        """
        if sum(map(len, self._may_follow.values())) > _MAX_CACHED_PAIRS:
            for cache in self._may_follow.values():
                cache.clear()
        edges = self._moves
        failures = self._failures
        outputs = self._outputs
        is_bpe = self._merges
        # One entry per position: (automaton state, best score, last piece on the best path).
        lattice = [(0, 0.0, "")]
        for word, prefix_length in zip(words, _common_prefix_lengths(words)):
            del lattice[prefix_length + 1 :]
            state = lattice[-1][0]
            for char in word[prefix_length:]:
                while state and char not in edges[state]:
                    state = failures[state]
                state = edges[state].get(char, 0)
                best, link = None, outputs[state]
                while link:
                    piece, length, score, pair_cache, link = link
                    _, prev_score, prev_piece = lattice[-length]
                    if is_bpe:
                        if (allowed := pair_cache.get(prev_piece)) is None:
                            allowed = pair_cache[prev_piece] = self._merges_back(
                                prev_piece, piece
                            )
                        if not allowed:
                            continue
                        link = None
                    if best is None or prev_score + score > best[1]:
                        best = state, prev_score + score, piece
                lattice.append(best or (state, lattice[-1][1], char))
            pieces, end = [], len(word)
            while end:
                pieces.append(piece := lattice[end][2])
                end -= len(piece)
            pieces.reverse()
            yield pieces

    def _insert(self, piece: str) -> int:
        state = 0
        for char in piece:
            state = self._moves[state].setdefault(char, len(self._moves))
            if state == len(self._moves):
                self._moves.append({})
        return state

    def _step(self, state: int, char: str) -> int:
        while state and char not in self._moves[state]:
            state = self._failures[state]
        return self._moves[state].get(char, 0)

    def _merges_back(self, prev_piece: str, piece: str) -> bool:
        """Return whether applying BPE to two concatenated pieces yields the same pieces.

        The highest-scoring pair is merged first, with ties going to the leftmost.
        """
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -inf) for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([prev_piece, piece] if prev_piece else [piece])


def _common_prefix_lengths(words: Sequence[str]) -> list[int]:
    """Return the length of each word's common prefix with the previous word, up to a limit."""
    prefixes = np.array(["", *words], f"U{_SHARED_PREFIX_CHARS}")
    code_points = prefixes.view(np.uint32).reshape(-1, _SHARED_PREFIX_CHARS)
    matches = (code_points[1:] == code_points[:-1]) & (code_points[1:] != 0)
    return np.logical_and.accumulate(matches, axis=1).sum(axis=1).tolist()
