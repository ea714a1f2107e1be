"""Accounts that act together, near copies of judged comments, and writing systems."""

import random
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

import models
from modwarden import jobs
from modwarden.functions.scripts import main_script
from modwarden.operators import accounts
from modwarden.sources.tables import read_table
from paths import data


def grouped(posts):
    """Brute force: accounts merged text by text."""
    by_text = defaultdict(set)
    for user, text in posts:
        if user is not None and len(models.words(text)) >= 3:
            by_text[text].add(user)
    shared = {t: us for t, us in by_text.items() if len(us) > 1}
    group = {u: {u} for us in shared.values() for u in us}
    for us in shared.values():
        merged = set().union(*(group[u] for u in us))
        for u in merged:
            group[u] = merged
    return {u: (min(g), len(g), sum(u in us for us in shared.values()), sum(p[0] == u and p[1] in shared for p in posts))
            for u, g in group.items()}


def test_coordinated_accounts(spark):
    posts = [(u, t) for i in range(40) for u, t in ((f"u{i:02}", f"chain link {i // 2}"), (f"u{(i + 1) % 30:02}", f"next chain link {i // 2}"))]
    posts += [("U01", "one two  three"), ("u99", "one two  three"), ("u99", "one two  three"), (None, "one two  three"),
              ("x", "only me here"), ("x", "only me here"), ("y", "too short"), ("z", "too short"), ("z", "")]
    found = accounts.coordinated_accounts(spark.createDataFrame(posts, "user_id string, clean_text string"))
    assert {r.user_id: tuple(r)[1:] for r in found.collect()} == grouped(posts)
    assert accounts.coordinated_accounts(spark.createDataFrame([], "user_id string, clean_text string")).count() == 0


def test_coordinated_accounts_of_stored_messages(spark):
    decoded = [(r.message_id, models.decode(bytes(r.data))) for r in read_table(spark, data("odd"), "comment_messages").distinct().collect()]
    posts = [(f["user_id"], models.clean_text(f["text"])) for _, (error, f, _) in decoded if error is None]
    assert {r.user_id: tuple(r)[1:] for r in jobs.coordinated_accounts(spark, data("odd")).collect()} == grouped(posts)


def near(candidates, sources):
    """Brute force: every candidate against every source."""
    out = {}
    for m, words in candidates.items():
        hits = [(len(words & s) / len(words | s), -i) for i, s in sources.items() if words and 5 * len(words & s) >= 4 * len(words | s)]
        if hits:
            out[m] = (max(hits)[0], -max(hits)[1], len(hits))
    return out


SCRIPTS = ["Latin", "Han", "Hiragana", "Katakana", "Cyrillic", "Greek", "Arabic", "Devanagari", "Hebrew", "Hangul", "Thai"]


def script(text):
    counts = {s.upper(): len(regex.findall(rf"(?=\p{{L}})\p{{Script={s}}}", text)) for s in SCRIPTS}
    return min(counts, key=lambda s: (-counts[s], s)) if any(counts.values()) else "NONE"


def test_main_script(spark):
    texts = ["hello", "привет", "ab вг", "日本ひ", "ひらがな漢", "12 !", "", None, "ªº", "ーー", "\U00020000\U00020001a", "γεια σου bro", "नमस्ते", "<b>да</b>"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", main_script(F.col("t")))
    assert {r[0]: r[1] for r in found.collect()} == {t: script(t or "") for t in texts}


def test_scorer_coverage_by_script(spark):
    scored = jobs.score_sentiment(spark, data("odd")).collect()
    texts = {r.message_id: r.text for r in jobs.clean_comments(spark, data("odd")).collect()}
    want = defaultdict(Counter)
    for r in scored:
        readable = bool(models.letter_tokens(r.clean_text))
        want[script(texts[r.message_id])].update(
            comments=1, emptied=not readable, unmatched=readable and r.hits == 0, hate=r.score <= -0.6)
    found = {r.script: tuple(r)[1:] for r in jobs.scorer_coverage_by_script(spark, data("odd")).collect()}
    assert found == {s: (c["comments"], c["emptied"], c["unmatched"], c["hate"]) for s, c in want.items()}
