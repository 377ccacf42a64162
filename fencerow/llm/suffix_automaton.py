"""A generalized suffix automaton that matches any token substring of a set of templates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """An automaton whose states group substrings with the same end positions in the templates.

    ``endings[state]`` lists these positions as (template index, exclusive end offset) pairs.
    """

    def __init__(self, templates: Sequence[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for template in templates:
            state = 0
            for token in template:
                state = self._extend(state, token)
        self.endings: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template_index, template in enumerate(templates):
            for stop, (state, _) in enumerate(self.matching_statistics(template), 1):
                while state > 0:
                    self.endings[state].append((template_index, stop))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def places(self, state: int, length: int, least: int) -> dict[tuple[int, int], int]:
        """Map template end positions to suffix match lengths of ``least`` or more tokens."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= least:
            for end_position in self.endings[state]:
                match_lengths.setdefault(end_position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_target(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
