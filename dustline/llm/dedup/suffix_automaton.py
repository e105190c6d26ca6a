"""Build a suffix automaton over a shard of passages and compute matching statistics against it.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985). The automaton has
fewer than two states and three transitions per word.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np

from dustline.llm.ragged import Ragged

ROOT = 0
NOT_FOUND = -1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Array-backed suffix automaton, where each state represents substrings with the same end positions.

    For each state, ``longest`` is the length of its longest substring, ``first_end`` is its first end position and
    ``link`` is its suffix link. Transition ``i`` leads to ``targets[i]``, with its source state and symbol packed
    into ``edges[i]``; ``edges`` is sorted. A word's symbol is its index in the sorted ``alphabet``.
    """

    alphabet: np.ndarray
    passage_starts: np.ndarray
    longest: np.ndarray
    first_end: np.ndarray
    link: np.ndarray
    edges: np.ndarray
    targets: np.ndarray

    @classmethod
    def build(cls, passages: Ragged) -> "SuffixAutomaton":
        """Index one or more passages, each terminated by a separator symbol outside the alphabet."""
        alphabet, symbols = np.unique(passages.values, return_inverse=True)
        transitions, *state_fields = _build_states(
            np.insert(symbols, passages.bounds[1:], len(alphabet)).tolist()
        )
        sources = np.repeat(
            np.arange(len(transitions)),
            np.fromiter(map(len, transitions), np.int64, len(transitions)),
        )
        edges = sources << 32 | np.fromiter(
            chain.from_iterable(transitions), np.int64, len(sources)
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32, len(sources)
        )
        order = np.argsort(edges)
        starts = passages.bounds + np.arange(len(passages) + 1)
        return cls(
            alphabet,
            starts,
            *(np.array(values, np.int32) for values in state_fields),
            edges[order],
            targets[order]
        )

    def matching_statistics(
        self, passages: Ragged, passage_limits: np.ndarray
    ) -> np.ndarray:
        """Return, for each word, the length of the longest substring ending there that occurs in the shard.

        Passage ``i`` is matched only against the first ``passage_limits[i]`` indexed passages. Matching is
        vectorized across passages and advances one word at a time.
        """
        symbols = _binary_search(self.alphabet, passages.values)
        end_limits = self.passage_starts[passage_limits]
        lengths = passages.lengths
        states = np.full(len(passages), ROOT)
        match_lengths = np.zeros(len(passages), np.int32)
        statistics = np.zeros(len(symbols), np.int32)
        for step in range(lengths.max(initial=0)):
            pending = np.flatnonzero(lengths > step)
            while len(pending):
                positions = passages.starts[pending] + step
                edge = _binary_search(
                    self.edges, states[pending] << 32 | symbols[positions]
                )
                target = self.targets[edge]
                can_advance = (edge != NOT_FOUND) & (
                    self.first_end[target] < end_limits[pending]
                )
                advancing = pending[can_advance]
                states[advancing] = target[can_advance]
                match_lengths[advancing] += 1
                statistics[positions[can_advance]] = match_lengths[advancing]
                pending = pending[~can_advance & (states[pending] != ROOT)]
                states[pending] = self.link[states[pending]]
                match_lengths[pending] = self.longest[states[pending]]
        return statistics

    def known_windows(
        self, passages: Ragged, passage_limits: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a mask of the positions where a match of at least ``length`` words starts."""
        return np.roll(
            self.matching_statistics(passages, passage_limits) >= length, 1 - length
        )


def _binary_search(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, NOT_FOUND)


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Run the online construction and return each state's transitions, longest length, first end and suffix link."""
    transitions: list[dict[int, int]] = [{}]
    longest = [0]
    first_end = [NOT_FOUND]
    link = [NOT_FOUND]
    current = ROOT
    for position, symbol in enumerate(symbols):
        suffix, current = current, len(transitions)
        transitions.append({})
        longest.append(position + 1)
        first_end.append(position)
        link.append(ROOT)
        while suffix != NOT_FOUND and symbol not in transitions[suffix]:
            transitions[suffix][symbol] = current
            suffix = link[suffix]
        if suffix == NOT_FOUND:
            continue
        target = transitions[suffix][symbol]
        if longest[target] == longest[suffix] + 1:
            link[current] = target
            continue
        # Only the target state's shorter substrings also end here, so split them off into a clone.
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        longest.append(longest[suffix] + 1)
        first_end.append(first_end[target])
        link.append(link[target])
        link[target] = link[current] = clone
        while suffix != NOT_FOUND and transitions[suffix][symbol] == target:
            transitions[suffix][symbol] = clone
            suffix = link[suffix]
    return transitions, longest, first_end, link
