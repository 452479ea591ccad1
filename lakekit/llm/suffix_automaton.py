"""A suffix automaton over several token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """Recognises every run of tokens that occurs in one of ``sequences``.

    ``ends[state]`` lists where the state's runs end, as (sequence, position) pairs.
    """

    def __init__(self, sequences: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, sequence in enumerate(sequences):
            state = 0
            for position, token in enumerate(sequence):
                state = self._extend(state, token)
                self.ends[state].append((number, position))
        # A run also ends wherever a longer run that it closes ends.
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            if self.link[state] > 0:
                above = self.ends[self.link[state]]
                above.extend(set(self.ends[state]).difference(above))

    def _state(self, longest: int, transitions: dict[int, int], link: int) -> int:
        self.next.append(transitions)
        self.longest.append(longest)
        self.link.append(link)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state that ``token`` leads to from ``state``, split off if it also stands for longer runs."""
        target = self.next[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._state(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new, state = self._state(self.longest[last] + 1, {}, 0), last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token)
        return new

    def matches(self, tokens: Iterable[int | None]) -> Iterator[tuple[int, int, int]]:
        """For each position: the position, the state and the length of the longest known run that ends there.

        Positions whose token occurs in no sequence (None) are passed over.
        """
        state = length = 0
        for position, token in enumerate(tokens):
            if token is None:
                state = length = 0
                continue
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield position, state, length
