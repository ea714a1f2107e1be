"""Comment-text cleaning as native Spark column expressions.

Every function maps a string ``Column`` to a string ``Column`` and is
built only from ``regexp_replace``, ``translate``, ``lower`` and
``rlike`` -- no Python UDF -- so the whole cleaner stays inside
whole-stage code generation and runs wherever the data is.

The single steps are usable on their own; :func:`clean_text` applies
them in the moderation job's order, in a fused form that gives the same
result with fewer passes over each string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modwarden.functions.charclass import EMOJI, PUNCTUATION, WS, digit_class_body

# Contractions and chat short forms expanded by the cleaner, matched as whole
# tokens (case-sensitive, ASCII apostrophe).  The value for "'s" starts with a space.
SHORT_FORMS = {
    "ain't": "are not", "'s": " is", "i'm": "i am", "aren't": "are not",
    "don't": "do not", "didn't": "did not", "won't": "will not", "can't": "cannot",
    "wouldn't": "would not", "hv": "have", "ik": "i know", "fr": "for real",
}

WS_RUN = f"[{WS}]+"
EDGE_WS = f"\\A[{WS}]+|[{WS}]+\\z"
# A mention or link: its marker, then everything up to the next white space.
LINK = f"(?:@|htt://|https?://|www)[^{WS}]+"
HTML_TAG = "<[^>]+>"
EMOJI_RUN = f"[{EMOJI}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric_token(sep_class: str) -> str:
    # A run of digits that is a whole token: bounded by separators or the ends.
    return f"(?<![^{sep_class}])[{digit_class_body()}]+(?![^{sep_class}])"


def trim_whitespace(c) -> Column:
    """Strip leading and trailing white space (the full Unicode set, tabs included)."""
    return F.regexp_replace(_col(c), EDGE_WS, "")


def drop_break_and_hash_chars(c) -> Column:
    """Delete line feeds, backslashes and '#'; a hashtag keeps its word."""
    return F.translate(_col(c), "\n\\#", "")


def ampersand_to_space(c) -> Column:
    """Replace each '&' by one space."""
    return F.translate(_col(c), "&", " ")


def collapse_whitespace(c) -> Column:
    """Turn every white-space run into one space and trim both ends."""
    single = F.regexp_replace(_col(c), WS_RUN, " ")
    return F.regexp_replace(single, "\\A | \\z", "")


def strip_html_tags(c) -> Column:
    """Delete '<...>' tags; entities such as '&amp;' are left alone."""
    return F.regexp_replace(_col(c), HTML_TAG, "")


def remove_mentions_and_urls(c) -> Column:
    """Delete '@' mentions and links up to the next white space.

    Markers are case-sensitive and may start inside a word, so
    'awwww' becomes 'a' and 'me@x.io' becomes 'me'.
    """
    return F.regexp_replace(_col(c), LINK, "")


def remove_punctuation(c) -> Column:
    """Delete the seven characters - + . ^ : , !"""
    return F.translate(_col(c), PUNCTUATION, "")


def drop_numeric_tokens(c) -> Column:
    """Drop tokens made only of digits, then join the rest with single spaces."""
    return collapse_whitespace(F.regexp_replace(_col(c), _numeric_token(WS), ""))


def remove_emoji(c) -> Column:
    """Delete emoji and the symbol ranges treated as emoji (this removes CJK text too)."""
    return F.regexp_replace(_col(c), EMOJI_RUN, "")


def lowercase_and_trim(c) -> Column:
    """Full Unicode lower-casing, then strip white space at both ends."""
    return trim_whitespace(F.lower(_col(c)))


def _expand_collapsed(s: Column, mapping: dict[str, str]) -> Column:
    """Expand whole tokens of a string whose only separators are single spaces."""
    if not mapping:
        return s
    keys = sorted(mapping, key=lambda k: (-len(k), k))
    quoted = "|".join(f"\\Q{k}\\E" for k in keys)
    any_key = f"(?<![^ ])(?:{quoted})(?![^ ])"
    out = s
    for key in keys:
        value = mapping[key].replace("\\", "\\\\").replace("$", "\\$")
        out = F.regexp_replace(out, f"(?<![^ ])\\Q{key}\\E(?![^ ])", value)
    # Most comments hold no short form: one scan decides whether to run the chain.
    return F.when(s.rlike(any_key), out).otherwise(s)


def expand_short_forms(c, mapping: dict[str, str] | None = None) -> Column:
    """Split at white space, replace whole tokens found in ``mapping`` and join with spaces.

    No value of the mapping contains a key as a token, so applying the
    replacements one after another equals a single pass.
    """
    mapping = SHORT_FORMS if mapping is None else mapping
    return _expand_collapsed(collapse_whitespace(c), mapping)


def clean_text(c, strip_html: bool = False, mapping: dict[str, str] | None = None) -> Column:
    """The moderation job's cleaner: text in, cleaned text out.

    Step order: trim, delete line feeds / backslashes / '#', '&' to space,
    collapse white space, (optionally strip HTML tags), remove mentions and
    links, collapse, remove punctuation, drop numeric tokens, remove emoji,
    lower-case and trim, expand short forms.

    Fused form: trimming and the collapses only move white space, and the
    link and digit patterns are bounded by white space, so they are folded
    into one normalisation to single spaces early and one collapse at the
    end.  White space must become plain spaces before emoji removal,
    because U+3000 lies inside the emoji range.
    """
    mapping = SHORT_FORMS if mapping is None else mapping
    s = F.translate(_col(c), "&\n\\#", " ")          # '&' -> ' ', delete LF, '\', '#'
    s = F.regexp_replace(s, WS_RUN, " ")
    if strip_html:
        s = F.regexp_replace(s, HTML_TAG, "")
    s = F.regexp_replace(s, LINK, "")
    s = F.translate(s, PUNCTUATION, "")
    s = F.regexp_replace(s, _numeric_token(" "), "")
    s = F.regexp_replace(s, EMOJI_RUN, "")
    s = F.lower(s)
    s = F.regexp_replace(F.regexp_replace(s, " {2,}", " "), "\\A | \\z", "")
    return _expand_collapsed(s, mapping)


def normalize_keyword(c) -> Column:
    """Search phrase key: trimmed, white-space runs made one space, lower-cased."""
    return F.lower(collapse_whitespace(c))


# Each single cleaning step, by name, for jobs that expose one step at a time.
STEPS = {
    "trim_whitespace": trim_whitespace,
    "drop_break_and_hash_chars": drop_break_and_hash_chars,
    "ampersand_to_space": ampersand_to_space,
    "collapse_whitespace": collapse_whitespace,
    "strip_html_tags": strip_html_tags,
    "remove_mentions_and_urls": remove_mentions_and_urls,
    "remove_punctuation": remove_punctuation,
    "drop_numeric_tokens": drop_numeric_tokens,
    "remove_emoji": remove_emoji,
    "lowercase_and_trim": lowercase_and_trim,
    "expand_short_forms": expand_short_forms,
}
