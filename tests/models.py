"""Plain-Python statements of what each job computes, used as brute-force checks."""

from __future__ import annotations

import json
import math
import unicodedata

SHORT_FORMS = {
    "ain't": "are not", "'s": " is", "i'm": "i am", "aren't": "are not",
    "don't": "do not", "didn't": "did not", "won't": "will not", "can't": "cannot",
    "wouldn't": "would not", "hv": "have", "ik": "i know", "fr": "for real",
}
COMMENT_FIELDS = ["timestamp", "text", "user_name", "user_id", "user_profile", "video_id"]


SPACES = {*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
LINK_STARTS = ("@", "htt://", "http://", "https://", "www")


def is_space(c):
    return ord(c) in SPACES


def words(s):
    """Maximal runs of characters that are not white space."""
    found = [""]
    for c in s:
        if not is_space(c):
            found[-1] += c
        elif found[-1]:
            found.append("")
    return [w for w in found if w]


def without(s, unwanted):
    return "".join(c for c in s if c not in unwanted)


def trim_whitespace(s):
    inked = [i for i, c in enumerate(s) if not is_space(c)]
    return s[inked[0]:inked[-1] + 1] if inked else ""


def drop_break_and_hash_chars(s):
    return without(s, "\n\\#")


def ampersand_to_space(s):
    return "".join(" " if c == "&" else c for c in s)


def collapse_whitespace(s):
    return " ".join(words(s))


def strip_html_tags(s):
    out, at = "", 0
    while at < len(s):
        end = s.find(">", at + 1) if s[at] == "<" else -1
        if end > at + 1:
            at = end + 1
        else:
            out, at = out + s[at], at + 1
    return out


def remove_mentions_and_urls(s):
    out, at = "", 0
    while at < len(s):
        start = next((x for x in LINK_STARTS if s.startswith(x, at)), None)
        end = at + len(start or "")
        if start and end < len(s) and not is_space(s[end]):
            while end < len(s) and not is_space(s[end]):
                end += 1
            at = end
        else:
            out, at = out + s[at], at + 1
    return out


def remove_punctuation(s):
    return without(s, "-+.^:,!")


def drop_numeric_tokens(s):
    return " ".join(w for w in words(s) if any(unicodedata.digit(c, None) is None for c in w))


def remove_emoji(s):
    return "".join(c for c in s if not (ord(c) >= 0x24C2 or ord(c) in (0x200D, 0x231A, 0x23CF, 0x23E9)))


def lowercase_and_trim(s):
    return trim_whitespace(s.lower())


def expand_short_forms(s):
    return " ".join(SHORT_FORMS.get(w, w) for w in words(s))


STEPS = {f.__name__: f for f in [
    trim_whitespace, drop_break_and_hash_chars, ampersand_to_space, collapse_whitespace, strip_html_tags,
    remove_mentions_and_urls, remove_punctuation, drop_numeric_tokens, remove_emoji, lowercase_and_trim,
    expand_short_forms,
]}


def clean_text(s, strip_html=False):
    s = ampersand_to_space(drop_break_and_hash_chars(trim_whitespace(s)))
    s = collapse_whitespace(s)
    if strip_html:
        s = strip_html_tags(s)
    s = collapse_whitespace(remove_mentions_and_urls(s))
    s = remove_emoji(drop_numeric_tokens(remove_punctuation(s)))
    return expand_short_forms(lowercase_and_trim(s))


def _no_constants(name):
    raise ValueError(name)


def decode(data: bytes):
    """(error, fields dict, extras dict) of one payload."""
    try:
        s = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    try:
        v = json.loads(s, parse_constant=_no_constants)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(v, dict):
        return "not_object", None, None
    if not isinstance(v.get("text"), str):
        return "no_text", None, None
    fields = {f: (v.get(f) if isinstance(v.get(f), str) else None) for f in COMMENT_FIELDS}
    extras = {k: val for k, val in v.items() if k not in COMMENT_FIELDS}
    return None, fields, extras


def letter_tokens(s):
    out, cur = [], []
    for c in s:
        if c.isalpha():
            cur.append(c)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def lexicon(rows):
    """rows of (term, weight, active) -> {normalised term: lowest weight}."""
    lex = {}
    for term, weight, active in rows:
        if not active:
            continue
        t = term.lower().strip()
        if t:
            lex[t] = min(weight, lex.get(t, weight))
    return lex


def score(clean, lex):
    ws = [lex[t] for t in letter_tokens(clean) if t in lex]
    s = sum(ws)
    return len(ws), s, s / math.sqrt(s * s + 16)


def follow_chain(pages):
    """pages: list of (page_id, token, next) of one crawl -> ([(step, page_id, token)], ended)."""
    best = {}
    for pid, tok, nxt in pages:
        if tok not in best or pid < best[tok][0]:
            best[tok] = (pid, nxt)
    if "" not in best:
        return [], "no_first_page"
    out, seen, tok = [], set(), ""
    while True:
        pid, nxt = best[tok]
        out.append((len(out), pid, tok))
        seen.add(tok)
        if nxt is None or nxt == "":
            return out, "last_page"
        if nxt not in best:
            return out, "missing_page"
        if nxt in seen:
            return out, "loop"
        tok = nxt
