"""The smallest automaton that accepts every substring of a text (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class SuffixAutomaton:
    """Greedily parses texts into the longest phrases that occur in a reference text.

    Symbols are integers below ``alphabet_size``; ``alphabet_size`` itself is the padding symbol.
    """

    def __init__(self, reference: Iterable[int], alphabet_size: int) -> None:
        transitions = _build_transitions(reference)
        self._shape = (len(transitions), alphabet_size + 1)
        # Store the transitions sparsely; the dense table is many times larger.
        self._places = np.int32(
            [
                state * self._shape[1] + symbol
                for state, edges in enumerate(transitions)
                for symbol in edges
            ]
        )
        self._targets = np.array(
            [target for edges in transitions for target in edges.values()],
            np.min_scalar_type(len(transitions)),
        )

    def count_phrases(self, texts: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each column of ``texts``.

        A symbol that is missing from the reference counts as one phrase.
        """
        table = np.zeros(self._shape, self._targets.dtype).ravel()
        table[self._places] = self._targets
        width = np.intp(self._shape[1])
        states = np.zeros(texts.shape[1], table.dtype)
        extension_counts = np.zeros(texts.shape[1], np.int32)
        for symbols in texts:
            next_states = table.take(states * width + symbols)
            extension_counts += (next_states > 0) & (states > 0)
            states = next_states + (next_states == 0) * table.take(symbols)
        return (texts != width - 1).sum(axis=0) - extension_counts


def _build_transitions(reference: Iterable[int]) -> list[dict[int, int]]:
    """Build each state's transitions incrementally. The initial state, 0, is never a target."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in reference:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
