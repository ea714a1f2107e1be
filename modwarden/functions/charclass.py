"""Character classes shared by the text expressions.

Spark evaluates regular expressions with java.util.regex, whose
built-in classes (``\\s``, ``\\p{Nd}``) do not agree with the white-space
and digit rules the cleaner follows.  The classes below are written out
as explicit code points so that every engine sees the same characters.
"""

from __future__ import annotations

import sys
from functools import lru_cache

# White space: the 29 code points a comment is split on.
WHITESPACE_RANGES = [
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2028), (0x2029, 0x2029),
    (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]

# Code points deleted as "emoji": U+24C2 up to the last code point, plus four singletons.
EMOJI_RANGES = [
    (0x200D, 0x200D), (0x231A, 0x231A), (0x23CF, 0x23CF), (0x23E9, 0x23E9),
    (0x24C2, 0x10FFFF),
]

# Punctuation deleted by the cleaner.
PUNCTUATION = "-+.^:,!"


def _java_class_body(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def _merge(codepoints) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    for cp in codepoints:
        if ranges and ranges[-1][1] == cp - 1:
            ranges[-1] = (ranges[-1][0], cp)
        else:
            ranges.append((cp, cp))
    return ranges


@lru_cache(maxsize=None)
def digit_ranges() -> tuple[tuple[int, int], ...]:
    """Code points whose Unicode Numeric_Type is Decimal or Digit.

    Generated from the rule (``str.isdigit``) rather than listed, since
    there are several hundred of them.
    """
    return tuple(_merge(cp for cp in range(sys.maxunicode + 1) if chr(cp).isdigit()))


WS = _java_class_body(WHITESPACE_RANGES)
EMOJI = _java_class_body(EMOJI_RANGES)


@lru_cache(maxsize=None)
def digit_class_body() -> str:
    return _java_class_body(digit_ranges())


def is_ws(ch: str) -> bool:
    cp = ord(ch)
    return any(lo <= cp <= hi for lo, hi in WHITESPACE_RANGES)
