"""Generalised suffix automaton over word sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Recognises every run of consecutive words of a set of items.

    A state stands for runs that end at the same places in the items. `longest[s]` is the length of
    its longest run and `shorter[s]` the state of the longest suffix that ends at more places.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[Hashable]]], window: int):
        self.window = window
        self.after: list[dict[Hashable, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        self.owners: dict[int, set[str]] = {}  # items that hold the window-long run of a state
        self.whole: dict[int, list[tuple[int, str]]] = {}  # items below window length, by their state
        held = [(name, words) for name, words in items if len(words)]
        for _, words in held:
            state = 0
            for word in words:
                state = self._grow(state, word)
        for name, words in held:
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= window:
                    self.owners.setdefault(self._holder(state, window), set()).add(name)
            if len(words) < window:
                self.whole.setdefault(self._holder(state, len(words)), []).append((len(words), name))
        #: Fewest words that can make a hit.
        self.least = min([window, *(n for found in self.whole.values() for n, _ in found)])

    def _state(self, after: dict, shorter: int, longest: int) -> int:
        self.after.append(after)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.after) - 1

    def _fitting(self, state: int, word: Hashable) -> int:
        """The state after `word` for runs no longer than the given state's; splits one that holds longer runs too."""
        target, length = self.after[state][word], self.longest[state] + 1
        if self.longest[target] == length:
            return target
        part = self._state(dict(self.after[target]), self.shorter[target], length)
        self.shorter[target] = part
        while state >= 0 and self.after[state].get(word) == target:
            self.after[state][word] = part
            state = self.shorter[state]
        return part

    def _grow(self, state: int, word: Hashable) -> int:
        if word in self.after[state]:
            return self._fitting(state, word)
        new = self._state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.after[state]:
            self.after[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._fitting(state, word)
        return new

    def _holder(self, state: int, length: int) -> int:
        """The state of the last `length` words."""
        while self.longest[self.shorter[state]] >= length:
            state = self.shorter[state]
        return state

    def step(self, state: int, length: int, word: Hashable) -> tuple[int, int]:
        """Read one word; returns the state and length of the longest run of item words that ends with it."""
        while word not in self.after[state]:
            state = self.shorter[state]
            if state < 0:
                return 0, 0
            length = self.longest[state]
        return self.after[state][word], length + 1

    def matches(self, words: Sequence[Hashable]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged spans of `words` that windows cover, and the items these windows come from."""
        spans: list[tuple[int, int]] = []
        names: set[str] = set()
        state = length = 0
        for end, word in enumerate(words, 1):
            state, length = self.step(state, length, word)
            reach = 0
            if length >= self.window:
                names |= self.owners[self._holder(state, self.window)]
                reach = self.window
            if self.whole:
                suffix = state
                while suffix > 0:
                    for n, name in self.whole.get(suffix, ()):
                        if n <= length:
                            names.add(name)
                            reach = max(reach, n)
                    suffix = self.shorter[suffix]
            if reach:
                start = end - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, names
