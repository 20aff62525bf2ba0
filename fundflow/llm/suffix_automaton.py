"""A generalized suffix automaton over word ids (Blumer et al. 1987), built once for vectorized matching."""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

ROOT = 0
_LANE_WORDS = 64


class SuffixAutomaton:
    """Recognizes every substring (contiguous span of words) of the given sequences.

    A state represents the substrings that share the same end positions. The longest has ``lengths[state]`` words.
    ``links[state]`` is the suffix link: the state of the longest suffix that also ends at other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for word in sequence:
                state = builder.extend(state, word)
        self.lengths = np.array(builder.lengths)
        self.links = np.array(builder.links)
        transition_keys = (
            _transition_key(state, word)
            for state, edges in enumerate(builder.edges)
            for word in edges
        )
        self._moves = pd.Index(np.fromiter(transition_keys, np.int64))
        self._targets = np.fromiter(
            (target for edges in builder.edges for target in edges.values()), np.int64
        )

    def match(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position.

        Negative ids denote out-of-vocabulary words. The input is scanned in parallel lanes, each starting at the
        root. A lane continues into the next lane's range while its match is longer than the one recorded there.
        """
        words = np.append(words, -1)
        states = np.full(len(words), ROOT)
        lengths = np.full(len(words), -1)
        is_lane_start = np.roll(words, 1) < 0
        is_lane_start[::_LANE_WORDS] = True
        positions = np.flatnonzero(is_lane_start & (words >= 0))
        state = np.zeros_like(positions)
        length = np.zeros_like(positions)
        while len(positions):
            self._step(state, length, words[positions])
            is_longer = length > lengths[positions]
            states[positions[is_longer]], lengths[positions[is_longer]] = (
                state[is_longer],
                length[is_longer],
            )
            is_active = is_longer & (words[positions + 1] >= 0)
            positions = positions[is_active] + 1
            state = state[is_active]
            length = length[is_active]
        return states[:-1], np.maximum(lengths[:-1], 0)

    def shorten(self, states: np.ndarray, length: int) -> np.ndarray:
        """Return the state of each match's suffix of ``length`` words. Matches must be at least that long."""
        states = states.copy()
        pending = np.arange(len(states))
        while len(
            pending := pending[self.lengths[self.links[states[pending]]] >= length]
        ):
            states[pending] = self.links[states[pending]]
        return states

    def _step(self, state: np.ndarray, length: np.ndarray, word: np.ndarray) -> None:
        """Advance each lane by one word, following suffix links until a transition matches or the root has none."""
        pending = np.arange(len(state))
        while len(pending):
            transition = self._moves.get_indexer(
                _transition_key(state[pending], word[pending])
            )
            matched = pending[transition >= 0]
            state[matched] = self._targets[transition[transition >= 0]]
            length[matched] += 1
            pending = pending[(transition < 0) & (state[pending] != ROOT)]
            state[pending] = self.links[state[pending]]
            length[pending] = self.lengths[state[pending]]


def _transition_key(state, word):
    return word * 2**31 + state


class _AutomatonBuilder:
    """Builds the suffix automaton incrementally, one word at a time."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]

    def extend(self, last: int, word: int) -> int:
        """Append a word to the sequence ending in state ``last`` and return its new end state."""
        if word in self.edges[last]:
            return self._exact_target(last, word)
        new_state = self._add({}, self.lengths[last] + 1, ROOT)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer substrings."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.edges[target]), self.lengths[state] + 1, self.links[target]
        )
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, edges: dict[int, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.edges) - 1
