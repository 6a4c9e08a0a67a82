"""Suffix automaton over sequences of hashable tokens."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of tokens that occurs in one of the added sequences.

    States and transitions grow in proportion to the tokens added.
    """

    def __init__(self, sequences: Iterable[Sequence[Hashable]] = ()):
        self.moves: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            self.add(sequence)

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.length.append(length)
        self.moves.append(moves)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, token: Hashable) -> int:
        """The state for ``state`` followed by ``token`` that is exactly one longer."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, dict(self.moves[target]), self.link[target])
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def add(self, sequence: Sequence[Hashable]) -> None:
        last = 0
        for token in sequence:
            if token in self.moves[last]:
                last = self._split(last, token)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and token not in self.moves[state]:
                self.moves[state][token] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, token)
            last = new

    def match_lengths(self, tokens: Sequence[Hashable]) -> list[int]:
        """For each token, the longest run ending there that an added sequence holds."""
        moves, link, length = self.moves, self.link, self.length
        state = matched = 0
        found = []
        for token in tokens:
            while token not in moves[state]:
                state = link[state]
                if state < 0:
                    state = matched = 0
                    break
                matched = length[state]
            else:
                state = moves[state][token]
                matched += 1
            found.append(matched)
        return found
