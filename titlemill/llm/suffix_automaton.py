"""A generalised suffix automaton that recognises every substring of a set of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A suffix automaton over token sequences, built in linear time.

    State 0 is the initial state, and ``prefix_states[i][j]`` is the state reached by ``sequences[i][:j + 1]``.
    A state represents substrings with the same set of end positions. The longest has ``lengths[state]`` tokens,
    and ``links[state]`` is the suffix link to the state of the next shorter suffixes.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        self.prefix_states: list[list[int]] = []
        for sequence in sequences:
            states = [0]
            for token in sequence:
                states.append(self._extend(states[-1], token))
            self.prefix_states.append(states[1:])

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def suffix_state(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a match that has reached ``state``."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._split(last, token)
        new_state = self._add(self.lengths[last] + 1, 0, {})
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._split(last, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning one if needed."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, suffix_link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
