"""Finding the terms of a lexicon, also misspelled by one edit, in many words at once.

The terms form a trie, and a Levenshtein automaton walks it: a state is the set of trie nodes that
the letters so far can have reached, each with its fewest edits. States are numbered when first
met, and their transitions kept in a table, so a block of words advances letter by letter with one
table lookup each and words that can't match any more drop out early.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEAD = 0


@dataclass(frozen=True)
class Term:
    """A whole word, or with ``stem`` the beginning of words."""

    letters: str
    stem: bool = False


class FuzzyLexicon:
    """An automaton accepting each term exactly, and with one edit if it has ``fuzzy_length``
    letters or more.

    ``outcomes`` numbers what a word can match: twice the term's index, plus one if misspelled.
    """

    def __init__(self, terms: list[Term], fuzzy_length: int = 5):
        self.terms = terms
        self.allowed = [int(len(t.letters) >= fuzzy_length and not t.stem) for t in terms]
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        for i, term in enumerate(terms):
            node = 0
            for letter in term.letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                node = self.children[node][letter]
            self.ends[node].append(i)
        self.alphabet = ["", *sorted({c for t in terms for c in t.letters})]
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.next = np.empty((0, len(self.alphabet)), np.int32)
        self.outcome = np.empty(0, np.int32)
        self._number((frozenset(), -1))
        self.first = self._number(self._close({0: 0}, -1))

    def classes(self, codes: np.ndarray) -> np.ndarray:
        """The alphabet index of each letter code; 0 for letters of no term."""
        table = np.zeros(0x110000, np.uint8 if len(self.alphabet) < 256 else np.int32)
        for i, letter in enumerate(self.alphabet[1:], 1):
            table[ord(letter)] = i
        return table[codes]

    def match(self, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The outcome of each word, given by its range in ``classes``; -1 if it matches nothing."""
        found = np.full(len(starts), -1, np.int32)
        active = np.arange(len(starts))
        state = np.full(len(starts), self.first, np.int32)
        at = starts.copy()
        while len(active):
            over = at >= ends[active]
            found[active[over]] = self.outcome[state[over]]
            active, state, at = active[~over], state[~over], at[~over]
            read = classes[at]
            after = self.next[state, read]
            if (missing := after < 0).any():
                for pair in np.unique(state[missing].astype(np.int64) * len(self.alphabet)
                                      + read[missing]):
                    self._extend(*divmod(int(pair), len(self.alphabet)))
                after = self.next[state, read]
            alive = after != DEAD
            active, state, at = active[alive], after[alive], at[alive] + 1
        return found

    def _number(self, state: tuple) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            if len(self.states) > len(self.next):
                rows = np.full((max(64, len(self.states)), len(self.alphabet)), -1, np.int32)
                self.next = np.concatenate([self.next, rows])
                self.outcome = np.concatenate([self.outcome, np.full(len(rows), -1, np.int32)])
            self.outcome[len(self.states) - 1] = self._accepted(state)
            if not state[0]:
                # Nothing more can be reached: the state keeps its match whatever follows.
                self.next[len(self.states) - 1] = len(self.states) - 1
        return self.numbers[state]

    def _extend(self, number: int, letter: int) -> None:
        """Add the transition of a state on a letter."""
        nodes, best = self.states[number]
        reached: dict[int, int] = {}
        for node, edits in nodes:
            if (child := self.children[node].get(self.alphabet[letter])) is not None:
                reached[child] = min(edits, reached.get(child, 2))
            if not edits:
                for other in (node, *self.children[node].values()):
                    reached.setdefault(other, 1)
        self.next[number, letter] = self._number(self._close(reached, best))

    def _close(self, reached: dict[int, int], best: int) -> tuple:
        """Add the nodes reached by leaving out a term's letter, and note completed stems."""
        for node, edits in list(reached.items()):
            if not edits:
                for child in self.children[node].values():
                    reached.setdefault(child, 1)
        stems = [2 * i for node, edits in reached.items() if not edits
                 for i in self.ends[node] if self.terms[i].stem]
        best = max([best, *stems])
        return frozenset(reached.items()), best

    def _accepted(self, state: tuple) -> int:
        """The outcome of a word that ends in ``state``: exact words first, then stems."""
        nodes, best = state
        exact = [2 * i for node, edits in nodes if not edits for i in self.ends[node]]
        near = [2 * i + 1 for node, edits in nodes if edits
                for i in self.ends[node] if self.allowed[i]]
        return max(exact) if exact else best if best >= 0 else max(near, default=-1)
