"""A generalised suffix automaton that indexes all substrings of token sequences in linear space.

See Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """An automaton in which each state represents the substrings with the same end positions.

    ``lengths[state]`` is the length of the state's longest substring, and ``links[state]`` is its
    suffix link. After construction, the edges are stored in flat arrays.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.lengths = array("i", [0])
        self.links = array("i", [-1])
        edges: list[dict[int, int]] = [{}]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(edges, state, token)
        self._first_edges = array("i", accumulate(map(len, edges), initial=0))
        self._tokens = array(
            "i", (token for outgoing in edges for token in sorted(outgoing))
        )
        self._targets = array(
            "i", (outgoing[token] for outgoing in edges for token in sorted(outgoing))
        )

    def longest_matches(
        self, tokens: Iterable[int], max_length: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, up to ``max_length``."""
        first_edges = self._first_edges
        labels = self._tokens
        targets = self._targets
        links = self.links
        lengths = self.lengths
        state = ROOT
        length = 0
        for token in tokens:
            while True:
                end = first_edges[state + 1]
                edge = bisect_left(labels, token, first_edges[state], end)
                if edge < end and labels[edge] == token:
                    state, length = targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = links[state]
                length = lengths[state]
            if length > max_length:
                length -= 1
                state = links[state] if lengths[links[state]] == length else state
            yield state, length

    def _extend(self, edges: list[dict[int, int]], last: int, token: int) -> int:
        """Append ``token`` to the sequence ending in state ``last`` and return the resulting state."""
        if token in edges[last]:
            return self._exact_target(edges, last, token)
        new_state = self._add_state(edges, {}, self.lengths[last] + 1, ROOT)
        while last >= ROOT and token not in edges[last]:
            edges[last][token] = new_state
            last = self.links[last]
        if last >= ROOT:
            self.links[new_state] = self._exact_target(edges, last, token)
        return new_state

    def _exact_target(self, edges: list[dict[int, int]], state: int, token: int) -> int:
        """Return an edge's target state, cloning it if it also represents longer substrings."""
        target = edges[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add_state(edges, dict(edges[target]), length, self.links[target])
        self.links[target] = clone
        while state >= ROOT and edges[state].get(token) == target:
            edges[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, edges: list[dict[int, int]], outgoing: dict, length: int, link: int
    ) -> int:
        edges.append(outgoing)
        self.lengths.append(length)
        self.links.append(link)
        return len(edges) - 1
