"""Generalised suffix automaton indexing all substrings of token sequences in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        self._ends: dict[int, list[tuple[int, int]]] = {}
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                self._ends.setdefault(state, []).append((sequence_id, end))
        self._extensions: list[list[int]] = [[] for _ in self._link]
        for state, link in enumerate(self._link[1:], 1):
            self._extensions[link].append(state)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions, state, length = self._next, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self._link[state]
                length = self._longest[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def ending_with(self, state: int) -> list[int]:
        """Return the state and all of its descendants in the suffix link tree."""
        states = [state]
        for current in states:
            states += self._extensions[current]
        return states

    def occurrences(self, state: int) -> list[tuple[int, int]]:
        """Return ``(sequence_id, end)`` for every occurrence of the state's substrings."""
        return [
            end
            for current in self.ending_with(state)
            for end in self._ends.get(current, ())
        ]

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._next[last]:
            return self._follow_exactly(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._follow_exactly(state, token)
        return new_state

    def _follow_exactly(self, state: int, token: Hashable) -> int:
        """Return the transition's target, cloning it if it also represents longer substrings."""
        target = self._next[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1
