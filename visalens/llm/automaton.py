"""Generalised suffix automaton over token sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of tokens of the sequences that were added.

    ``scan`` streams another sequence through it and keeps the longest run that
    ends at each token.  Runs are followed up to ``width`` tokens, so that equal
    runs of that length always end in the same state.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, link: int, moves: dict[Hashable, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, source: int, token: Hashable, target: int) -> int:
        """The state for exactly source's run and ``token``, cloned from ``target`` where that also holds longer runs."""
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._state(self.length[source] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while source >= 0 and self.next[source].get(token) == target:
            self.next[source][token] = clone
            source = self.link[source]
        return clone

    def add(self, tokens: Sequence[Hashable]) -> None:
        last = 0
        for token in tokens:
            target = self.next[last].get(token)
            if target is not None:
                last = self._split(last, token, target)
                continue
            new, at = self._state(self.length[last] + 1, 0, {}), last
            while at >= 0 and token not in self.next[at]:
                self.next[at][token] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self._split(at, token, self.next[at][token])
            last = new

    def scan(self, tokens: Sequence[Hashable | None]) -> Iterator[tuple[int, int, int]]:
        """(position, matched length, state) of each token at which a known run ends; None matches nothing."""
        moves, link, length, width = self.next, self.link, self.length, self.width
        state = matched = 0
        for at, token in enumerate(tokens):
            if token is None:
                state = matched = 0
                continue
            target = moves[state].get(token)
            while target is None and state:
                state = link[state]
                matched = length[state]
                target = moves[state].get(token)
            if target is None:
                continue
            state = target
            matched += 1
            if matched >= width:
                matched = width
                while length[link[state]] >= width:
                    state = link[state]
            yield at, matched, state
