"""Collocations and source divergence against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from modwarden.llm import divergence, phrases, tokens

ODD_ROWS = [(None, None, None), ("", "", ""), ("en", None, "Ünder scores a.b, C!d\n\x0b\te\r\rf"), ("en", "a", "word " * 3000), ("xx", "only", "12 34"),
            ("en", "b", "ſharp K elvin \x1c fs \x85 nel"), ("en", "b", "ſharp K elvin \x1c fs \x85 nel")]


def made_up_docs(seed, n=400):
    """Documents of few words, so that phrases repeat; some phrases come as a whole."""
    rng = random.Random(seed)
    words = ["Ab", "cd", "ef", "gh", "ij", "KL", "mn", "öp", "q-r"]
    rows = []
    for _ in range(n):
        parts = [rng.choice([*words, "new york city", "new york", "once upon a time", "a time", "."]) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "c", None]), " ".join(parts).replace(" .", rng.choice([".", "\n", " ?"]))))
    return rows + ODD_ROWS


def brute_collocations(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, _, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, found in counts.items():
        likely = {p: a for p, a in found.items() if " " in p and a >= least}
        kept = []
        for phrase, a in likely.items():
            if any(f" {phrase} " in f" {other} " and 100 * b >= 80 * a for other, b in likely.items() if len(other) > len(phrase)):
                continue
            words = phrase.split(" ")
            parts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
            kept.append((-score, -a, phrase.encode(), *parts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out


@pytest.mark.parametrize("least, top", [(30, 2000), (5, 7), (3, 1)])
def test_collocations_equal_brute_force(spark, least, top):
    rows = made_up_docs(least)
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3).selectExpr("*", "1 AS score", "2 AS n")
    found = phrases.collocations(docs, least=least, top=top)
    assert {tuple(r) for r in found.collect()} == brute_collocations(rows, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_collocations_without_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", "a b c"), ("en", None)], "lang string, text string")).count() == 0


def brute_divergence(rows, least_docs):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        groups[lang].add(source)
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        q = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(p[s][t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("least_docs", [10, 1, 10_000])
def test_divergence_equals_brute_force(spark, least_docs):
    rows = made_up_docs(least_docs, 300) + [("en", f"s{i % 7}", f"rare{'abcdefghij'[i % 10] * (i % 23)}") for i in range(300)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3).selectExpr("*", "1 AS term", "2 AS value")
    assert {tuple(r) for r in divergence.source_divergence(docs, least_docs).collect()} == brute_divergence(rows, least_docs)


def test_divergence_of_an_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []


def test_slices_hold_every_text(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "SLICE_BYTES", 10)
    texts = [b"abc", None, b"d" * 35, b"", b"ef", b"g" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    cut = list(tokens.slices([batch], "text"))
    assert [t for part in cut for t in part["text"].to_pylist()] == texts and len(cut) > 2
