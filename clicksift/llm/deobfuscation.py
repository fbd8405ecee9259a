"""Restore words that are disguised by look-alike signs, spacing and repeated letters."""

from __future__ import annotations

import re

import numpy as np

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "aeiou",
}
SEPARATORS = "-_.,'~ "
#: Cost of reading a sign as a letter, and of taking a letter for a repeat of the last one.
READ_COST, REPEAT_COST = 1.0, 1.5
#: Cost of beginning a word of either kind.
WORD_COST = float(np.log(2))

_OTHER = 26  # anything but a-z, which also ends a word
SYMBOLS = 27
_NEVER = float("inf")
_CODES = np.full(256, _OTHER, np.int64)
_CODES[65:91] = _CODES[97:123] = np.arange(26)
_ODD = re.compile(r"[^a-z]|(.)\1")
_STRETCHED = re.compile(r"(.)\1{3,}")
_READABLE = re.compile(f"[a-z{re.escape(''.join(LOOKALIKES) + SEPARATORS)}]*")


def letter_codes(data: np.ndarray) -> np.ndarray:
    """Number UTF-8 bytes by letter, regardless of case."""
    return _CODES[data]


class CharacterModel:
    """Chance of each letter after two others, in words of a corpus and in words to look out for.

    `costs` holds the negative logarithms for both kinds of word. Each kind is as likely to begin.
    """

    def __init__(self, corpus: np.ndarray, words: dict[str, float]):
        own = np.zeros((SYMBOLS,) * 3)
        for word in (w for w in words if w.isascii() and w.isalpha()):
            codes = [_OTHER, _OTHER, *(ord(c) - 97 for c in word), _OTHER]
            for i in range(len(codes) - 2):
                own[tuple(codes[i : i + 3])] += 1
        share = lambda n: n / np.maximum(n.sum(axis=2, keepdims=True), 1e-9)
        with np.errstate(divide="ignore"):
            self.costs = [(-np.log(share(n))).tolist() for n in (corpus + 0.1, own)]

    def restore(self, token: str) -> str:
        """The likeliest plain reading of a lower-case token; plain tokens return as they are.

        A space may end a word or stand within one. As no word has three equal letters in a row,
        further repeats say nothing and are left out. Takes time in proportion to the length.
        """
        if not _ODD.search(token) or not _READABLE.fullmatch(token):
            return token
        # Best cost and last step for each kind of word and pair of last letters; a step names the one before it.
        paths = {(kind, _OTHER, _OTHER): (WORD_COST, None) for kind in (0, 1)}
        for sign in _STRETCHED.sub(r"\1\1\1", token):
            letters = sign if "a" <= sign <= "z" else LOOKALIKES.get(sign, "")
            if sign == " ":
                for (kind, a, b), (cost, step) in list(paths.items()):
                    if b != _OTHER:
                        for next_ in (0, 1):
                            _keep(paths, (next_, _OTHER, _OTHER), cost + self.costs[kind][a][b][_OTHER] + WORD_COST, (step, " "))
            if not letters:
                continue
            price, after = (0.0 if sign in letters else READ_COST), {}
            for (kind, a, b), (cost, step) in paths.items():
                costs = self.costs[kind][a][b]
                for letter in letters:
                    code = ord(letter) - 97
                    if code == b:  # the same letter again may be meant once
                        _keep(after, (kind, a, b), cost + price + REPEAT_COST, step)
                    if costs[code] < _NEVER:
                        _keep(after, (kind, b, code), cost + price + costs[code], (step, letter))
            paths = after
        step = min(((cost + self.costs[kind][a][b][_OTHER], kind, a, b), step) for (kind, a, b), (cost, step) in paths.items())[1]
        reading = []
        while step:
            step, letter = step
            reading.append(letter)
        return "".join(reversed(reading))


def _keep(paths: dict, state: tuple[int, int], cost: float, step: tuple | None) -> None:
    if state not in paths or cost < paths[state][0]:
        paths[state] = (cost, step)
