"""Word-level suffix automaton for substring matching against a set of passages.

Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Suffix automaton with linear-time construction and queries, and at most two states per word."""

    def __init__(self, passages: Iterable[Sequence[Hashable]] = ()) -> None:
        self._edges: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0
        for passage in passages:
            self.add(passage)

    def add(self, passage: Sequence[Hashable]) -> None:
        """Add a passage, followed by a ``None`` sentinel so that matches cannot span passages."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        last = self._last
        for word in (*passage, None):
            state, last = last, len(edges)
            edges.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = links[state]
            if state < 0:
                continue
            target = edges[state][word]
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            links[target] = links[last] = clone
            while state >= 0 and edges[state].get(word) == target:
                edges[state][word] = clone
                state = links[state]
        self._last = last

    def matching_statistics(self, words: Sequence[Hashable]) -> list[int]:
        """Return the length of the longest match with any passage that ends at each word."""
        edges = self._edges
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        statistics = []
        for word in words:
            while state and word not in edges[state]:
                state = links[state]
                match_length = lengths[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            statistics.append(match_length)
        return statistics
