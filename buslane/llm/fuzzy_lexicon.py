"""Fuzzy matching of words against a lexicon, using Levenshtein automata over a trie.

The Levenshtein automata of all terms share the lexicon's trie, so a state of the combined automaton
is a set of trie nodes, each with its minimum edit distance. These sets are assigned ids as words
reach them, which lazily builds a DFA transition table. All words in a chunk advance through the
table together, one character at a time, and nearly all are rejected after two or three steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The transition table is reset between chunks once it exceeds this many cells.
_MAX_TABLE_CELLS = 1 << 22

_DEAD, _START, _UNKNOWN = 0, 1, -1


class Term(NamedTuple):
    """A word to match within ``max_edits`` edits. A ``stem`` also matches with any suffix."""

    text: str
    max_edits: int = 0
    stem: bool = False


class _Trie:
    """Trie of terms keyed by character id. Each node stores its subtree's largest ``max_edits``."""

    def __init__(self, terms: Sequence[Term], char_to_id: dict[str, int]) -> None:
        self.children: list[dict[int, int]] = [{}]
        self.budget = [0]
        self.ending: list[list[int]] = [[]]
        for term_id, term in enumerate(terms):
            node = 0
            self.budget[0] = max(self.budget[0], term.max_edits)
            for char_id in map(char_to_id.get, term.text):
                if char_id not in self.children[node]:
                    self.children[node][char_id] = len(self.children)
                    self.children.append({})
                    self.budget.append(0)
                    self.ending.append([])
                node = self.children[node][char_id]
                self.budget[node] = max(self.budget[node], term.max_edits)
            self.ending[node].append(term_id)


class FuzzyLexicon:
    """Matches each word to the closest term by edit distance, breaking ties by term order."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = list(terms)
        alphabet = sorted({char for term in terms for char in term.text})
        char_to_id = {char: char_id for char_id, char in enumerate(alphabet, 1)}
        self._trie = _Trie(terms, char_to_id)

        # Id 0 is reserved for characters that appear in no term.
        self._letter_of = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        self._letter_of[[ord(char) for char in alphabet]] = list(char_to_id.values())
        self._width = len(alphabet) + 1
        self._forget_states()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted indices of matching words, their term ids and their edit distances.

        Word ``i`` is ``code_points[starts[i]:ends[i]]`` and must not be empty.
        """
        if len(self._states) * self._width > _MAX_TABLE_CELLS:
            self._forget_states()
        final_states = np.zeros(len(starts), np.int32)
        word_indices, states = np.arange(len(starts)), np.full(
            len(starts), _START, np.int32
        )
        positions = starts
        while len(word_indices):
            states = self._step(
                states, self._letter_of.take(code_points.take(positions), mode="clip")
            )
            positions = positions + 1
            at_end = positions == ends
            final_states[word_indices[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_indices, states, positions, ends = (
                a.take(active) for a in (word_indices, states, positions, ends)
            )
        matched = np.flatnonzero(self._accepted[final_states, 1] >= 0)
        edits, term_ids = self._accepted[final_states[matched]].T
        return matched, term_ids, edits

    def _step(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        cells = states * self._width + char_ids
        for cell in np.unique(cells[self._table.take(cells) == _UNKNOWN]).tolist():
            state, char_id = divmod(cell, self._width)
            next_state = self._follow(*self._states[state], char_id)
            self._table[state, char_id] = next_state
        return self._table.take(cells)

    def _forget_states(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._table = np.full((2, self._width), _UNKNOWN, np.int32)
        self._accepted = np.full((2, 2), -1, np.int32)
        self._number([], None)
        self._number([(0, 0)], None)

    def _follow(
        self, positions: tuple, best_stem: tuple[int, int] | None, char_id: int
    ) -> int:
        """Return the next state id, consuming a character as an insertion, match or substitution."""
        frontier = []
        for node, edits in positions:
            frontier.append((node, edits + 1))
            for expected, child in self._trie.children[node].items():
                frontier.append((child, edits + (expected != char_id)))
        return self._number(frontier, best_stem)

    def _number(
        self, frontier: list[tuple[int, int]], best_stem: tuple[int, int] | None
    ) -> int:
        """Return the state id for ``frontier`` plus any deletions, retaining the best stem match."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._trie.budget[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self._trie.children[node].values()
                ]
        matches = [best_stem] if best_stem else []
        for node, edits in min_edits.items():
            term_ids = self._trie.ending[node]
            matches += [
                (edits, i) for i in term_ids if edits <= self._terms[i].max_edits
            ]
        best_stem = min(
            (match for match in matches if self._terms[match[1]].stem), default=None
        )

        state = (tuple(sorted(min_edits.items())), best_stem)
        if state not in self._numbers:
            if len(self._states) == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepted = np.vstack(
                    [self._accepted, np.full_like(self._accepted, -1)]
                )
            self._accepted[len(self._states)] = min(matches, default=(-1, -1))
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]
