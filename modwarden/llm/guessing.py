"""How many guesses a password takes, as the cheapest way to put it together from guessable parts."""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import log2

#: Rows of a keyboard; each is half a key to the right of the one above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (2 * column + row, row) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}
SHORTEST_WORD, LONGEST_WORD = 3, 24

YEAR = r"(?:19|20)[0-9]{2}"
DAY_OR_MONTH = r"(?:0?[1-9]|[12][0-9]|3[01])"
DATE = re.compile(rf"(?=({DAY_OR_MONTH}([-./]?){DAY_OR_MONTH}\2{YEAR}|{YEAR}([-./]?){DAY_OR_MONTH}\3{DAY_OR_MONTH}))")
YEARS = re.compile(f"(?=({YEAR}))")
LETTERS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text: str) -> str:
    """``text`` with A-Z in lower case, as words are counted."""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def fragments(value: str) -> set[str]:
    """The parts of ``value`` that may be words."""
    return {run[0][i:j] for run in LETTERS.finditer(lower(value)) for i in range(len(run[0]))
            for j in range(i + SHORTEST_WORD, min(len(run[0]), i + LONGEST_WORD) + 1)}


def _char_bits(char: str) -> float:
    return log2(10 if char.isdigit() else 26 if char.isalpha() else 33) + char.isupper()


def _runs(value: str, follows) -> list[tuple[int, int]]:
    """Longest stretches of three or more characters that each follow the one before."""
    ends = [i for i in range(1, len(value)) if not follows(value[i - 1], value[i])] + [len(value)]
    return [(start, end) for start, end in zip([0, *ends], ends) if end - start >= 3]


def _next_key(a: str, b: str) -> bool:
    if a not in KEYS or b not in KEYS:
        return ord(b) - ord(a) == 1 and a.isalnum() and b.isalnum()
    (x, row), (to_x, to_row) = KEYS[a], KEYS[b]
    return a != b and abs(x - to_x) <= 2 and abs(row - to_row) <= 1 or ord(b) - ord(a) == 1


def _turns(keys: str) -> bool:
    """Whether a walk over three characters changes its direction."""
    a, b, c = (KEYS.get(key, (0, 0)) for key in keys)
    in_order = ord(keys[1]) - ord(keys[0]) == ord(keys[2]) - ord(keys[1])
    return not in_order and (b[0] - a[0], b[1] - a[1]) != (c[0] - b[0], c[1] - b[1])


def guess_bits(value: str, words: Mapping[str, float]) -> float:
    """The base-2 logarithm of the guesses that ``value`` takes.

    Dynamic programming over its characters: up to each one, the cheapest split into words,
    dates, repeats, keyboard walks and single characters that have to be tried out.  ``words``
    gives the bits of each known word, the rarer the more.  An empty value takes no guess.
    """
    low = lower(value)
    ending: list[list[tuple[int, float]]] = [[(i, _char_bits(value[i]))] for i in range(len(value))]

    for run in LETTERS.finditer(low):
        for i in range(run.start(), run.end()):
            for j in range(i + SHORTEST_WORD, min(run.end(), i + LONGEST_WORD) + 1):
                if low[i:j] in words:
                    capitals = sum(c.isupper() for c in value[i:j])
                    case = 0 if not capitals else 1 if capitals == j - i or capitals == 1 and value[i].isupper() else capitals + 1
                    ending[j - 1].append((i, words[low[i:j]] + case))
    for pattern, bits in ((YEARS, log2(200)), (DATE, log2(200 * 366 * 4))):
        for found in pattern.finditer(value):
            ending[found.end(1) - 1].append((found.start(), bits))
    # a run may lose its first character to the part before it
    for start, end in _runs(value, str.__eq__):
        for i in (start, start + 1):
            for j in range(i + 3, end + 1):
                ending[j - 1].append((i, _char_bits(value[i]) + log2(j - i)))
    for start, end in _runs(low, _next_key):
        for i in (start, start + 1):
            turns = 0
            for j in range(i + 3, end + 1):
                turns += _turns(low[j - 3:j])
                ending[j - 1].append((i, log2(len(KEYS)) + log2(j - i) + 2 * turns))

    best = [0.0]
    for parts in ending:
        best.append(min(best[start] + bits for start, bits in parts))
    return best[-1]
