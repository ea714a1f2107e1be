import json

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import models
from paths import data
from modwarden import jobs
from modwarden.functions import text

# [case, text, expected clean text]; made-up comments chosen to exercise each cleaning rule.
GOLDEN = json.loads(r'''[
[0, "  Hello   WORLD  ", "hello world"],
[1, "line one\nline two", "line oneline two"],
[2, "line one\r\nline two", "line one line two"],
[3, "a\\b #tag R&D", "ab tag r d"],
[4, "<b>bold</b> text", "<b>bold</b> text"],
[5, "@bob see https://x.io/a?b=1 now", "see now"],
[6, "https://x.io/?a=1&b=2", "b=2"],
[7, "mail me@example.com", "mail me"],
[8, "awwww so awww cute", "a so awww cute"],
[9, "HTTP://X.IO WWW.X.IO", "http//xio wwwxio"],
[10, "htt://x y", "y"],
[11, "@ home", "@ home"],
[12, "see @bob\nyou there", "see there"],
[13, "well-known, really?! a+b ^_^", "wellknown really? ab _"],
[14, "3.14 1,000 10:30 -5 2nd $5 50%", "2nd $5 50%"],
[15, "x ² ½ ٣ ①", "x ½"],
[16, "100😀 ok", "100 ok"],
[17, "good😀bad", "goodbad"],
[18, "你好 안녕 привет", "привет"],
[19, "⌚ ⌛ ™", "⌛ ™"],
[20, "I'm sure it's fr, IK", "i am sure it's for real i know"],
[21, "he 's here", "he  is here"],
[22, "'s ok", " is ok"],
[23, "don’t can't?", "don’t can't?"],
[24, "ain't aren't don't didn't won't can't wouldn't hv", "are not are not do not did not will not cannot would not have"],
[25, "Tom &amp; Jerry", "tom amp; jerry"],
[26, "a b\u001fc　d", "a b c d"],
[27, "😀 123 !!!", ""],
[28, "", ""],
[29, "ΟΔΟΣ İ", "οδος i̇"]
]''')

# Characters where the cleaning rules differ: every white-space kind, digits of
# several scripts, the seven punctuation marks, link markers, emoji and CJK.
ALPHABET = list(
    "abcdefhinoprstwxyzABCHIKPSTW0123456789 \t\n\r\x0b\x0c\x1c\x1f\x85\xa0     "
    "  　#&\\@:/.-+^,!?_$%'’<>;²½٣①𝟙ΟΔΟΣοσςİıДд你好😀⌚⌛™‍⌚⏏⏩️ⓁⓂ"
)
TOKENS = ["http://", "https://", "htt://", "www", "@", "'s", "i'm", "can't", "fr", "ik", "hv", "<b>", "</b>", "&amp;"]
texts = st.lists(st.one_of(st.sampled_from(ALPHABET), st.sampled_from(TOKENS)), max_size=30).map("".join)


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", fn(F.col("t")).alias("o")).collect()
    return [r.o for r in sorted(rows, key=lambda r: r.i)]


def test_golden_cases(spark):
    got = _run(spark, [t for _, t, _ in GOLDEN], text.clean_text)
    assert got == [e for _, _, e in GOLDEN]


def test_strip_html_option(spark):
    assert _run(spark, ["<b>bold</b> text"], lambda c: text.clean_text(c, strip_html=True)) == ["bold text"]


def test_golden_cases_match_model():
    assert [models.clean_text(t) for _, t, _ in GOLDEN] == [e for _, _, e in GOLDEN]


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_steps_match_model_on_random_text(spark, values):
    for name, fn in text.STEPS.items():
        assert _run(spark, values, fn) == [models.STEPS[name](v) for v in values], name
    assert _run(spark, values, text.clean_text) == [models.clean_text(v) for v in values]
    assert _run(spark, values, lambda c: text.clean_text(c, strip_html=True)) == [
        models.clean_text(v, strip_html=True) for v in values]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_steps_on_stored_comments(spark, folder):
    rows = jobs.clean_comments(spark, data(folder)).collect()
    for r in rows:
        assert r.clean_text == models.clean_text(r.text), r.text
    for name in ["trim_whitespace", "remove_mentions_and_urls", "drop_numeric_tokens", "expand_short_forms"]:
        for r in getattr(jobs, name)(spark, data(folder)).collect():
            assert r.out == models.STEPS[name](r.text), (name, r.text)


def test_cleaner_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a",)], "t string").select(text.clean_text(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
