"""Word-level suffix automaton for one shard of reference passages."""

from collections.abc import Iterable, Sequence


class SuffixAutomaton:
    """Matches word sequences that occur at least ``min_count`` times in the given passages.

    Each passage is paired with its occurrence count. Uses the online construction of Blumer et al.
    (1985), restarted at the root for each passage, which creates fewer than two states per word.
    """

    def __init__(
        self, passages: Iterable[tuple[Sequence[str], int]], min_count: int = 1
    ) -> None:
        self._moves: list[dict[str, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        prefixes = [(self._add(words), n_copies) for words, n_copies in passages]
        self._frequent = [count >= min_count for count in self._occurrences(prefixes)]
        self._frequent[0] = False

    def matching_statistics(self, words: Sequence[str]) -> list[int]:
        """Return the length of the longest match ending at each word."""
        edges = self._moves
        links = self._links
        lengths = self._lengths
        frequent = self._frequent
        state = match_length = 0
        match_lengths = []
        for word in words:
            target = edges[state].get(word, 0)
            while state and not frequent[target]:
                state = links[state]
                match_length = lengths[state]
                target = edges[state].get(word, 0)
            if frequent[target]:
                state = target
                match_length += 1
            match_lengths.append(match_length)
        return match_lengths

    def spans(self, words: Sequence[str], min_words: int) -> list[tuple[int, int]]:
        """Return the start and end of each maximal match of at least ``min_words`` words."""
        match_lengths = self.matching_statistics(words)[min_words - 1 :]
        ends = {
            end - n: end
            for end, n in enumerate(match_lengths, min_words)
            if n >= min_words
        }
        return list(ends.items())

    def _add(self, words: Sequence[str]) -> list[int]:
        """Insert a passage and return the state of each of its prefixes."""
        edges = self._moves
        links = self._links
        lengths = self._lengths
        last = 0
        states = []
        for word in words:
            if word in edges[last]:
                last = self._exact_target(last, word)
            else:
                state, last = last, len(edges)
                edges.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = self._exact_target(state, word)
            states.append(last)
        return states

    def _exact_target(self, state: int, word: str) -> int:
        """Follow ``word`` from ``state``, cloning the target unless it is one word longer."""
        edges = self._moves
        links = self._links
        lengths = self._lengths
        target = edges[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and edges[state][word] == target:
            edges[state][word] = clone
            state = links[state]
        return clone

    def _occurrences(self, prefixes: list[tuple[list[int], int]]) -> list[int]:
        counts = [0] * len(self._moves)
        links = self._links
        for states, n_copies in prefixes:
            for state in states:
                counts[state] += n_copies
        for state in sorted(
            range(1, len(counts)), key=self._lengths.__getitem__, reverse=True
        ):
            counts[links[state]] += counts[state]
        return counts
