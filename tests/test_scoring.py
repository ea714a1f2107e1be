import math

import pytest
from pyspark.sql import functions as F

import models
from paths import data
from modwarden import jobs
from modwarden.operators import routing, scoring
from modwarden.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lexicon_score_matches_model(spark, folder):
    terms = read_table(spark, data(folder), "lexicon_terms").collect()
    lex = models.lexicon([(t.term, t.weight, t.active) for t in terms])
    for r in jobs.score_sentiment(spark, data(folder)).collect():
        hits, s, score = models.score(r.clean_text, lex)
        assert (r.hits, r.s) == (hits, s)
        assert r.score == score


def test_join_path_equals_inline_path(spark):
    lex = scoring.prepare_lexicon(read_table(spark, data("sf0.01"), "lexicon_terms"))
    cleaned = jobs.clean_comments(spark, data("sf0.01"))
    inline = scoring.LexiconScorer(lex)(cleaned).select("message_id", "hits", "s", "score")
    joined = scoring.LexiconScorer(lex, max_inline_terms=0)(cleaned).select("message_id", "hits", "s", "score")
    assert sorted(inline.collect()) == sorted(joined.collect())


def test_null_text_has_no_score_however_large_the_lexicon(spark):
    lex = spark.createDataFrame([("bad", -3), ("good", 2)], "term string, weight int")
    df = spark.createDataFrame([(None,), ("",), ("bad good",)], "clean_text string")
    for limit in (0, 10):
        rows = routing.label_sentiment(scoring.LexiconScorer(lex, max_inline_terms=limit)(df)).collect()
        found = {r.clean_text: (r.s, r.score is None, r.sentiment) for r in rows}
        assert found == {None: (None, True, "NA"), "": (0, False, "normal"), "bad good": (-1, False, "normal")}


def test_one_word_of_weight_minus_three_is_exactly_the_threshold(spark):
    lex = spark.createDataFrame([("bad", -3)], "term string, weight int")
    df = spark.createDataFrame([("so bad",), ("",), ("bad bad",)], "clean_text string")
    rows = scoring.LexiconScorer(lex)(df).collect()
    assert rows[0].score == -0.6 and rows[1].score == 0.0 and rows[1].hits == 0
    assert rows[2].score == -6 / math.sqrt(52)


def test_labels_at_the_boundary(spark):
    vals = [-1.0, -0.6, -0.6000000238418579, -0.5999999, 0.0, 1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "score double")
    got = [r.sentiment for r in routing.label_sentiment(df).collect()]
    assert got == ["hate", "hate", "hate", "normal", "normal", "normal", "NA", "NA"]


def test_routes_are_disjoint_and_complete(spark):
    df = spark.createDataFrame([("hate",), ("normal",), ("NA",), (None,)], "sentiment string")
    flagged, rest = routing.split_routes(df)
    assert [r.sentiment for r in flagged.collect()] == ["hate"]
    assert sorted(r.sentiment or "" for r in rest.collect()) == ["", "NA", "normal"]
    assert [r.branch for r in routing.route_comments(df).collect()] == ["flagged", "rest", "rest", "rest"]


def test_service_scorer_keeps_failed_rows(spark):
    def factory():
        # Made-up service: it fails on any text containing "boom".
        def score(t):
            if "boom" in t:
                raise RuntimeError("made-up service failure")
            return -1.0
        return score

    df = spark.createDataFrame([("a",), ("boom",), ("c",)], "clean_text string")
    out = scoring.score_with_service(df, factory).collect()
    assert [r.score for r in out] == [-1.0, None, -1.0]
    labelled = routing.label_sentiment(scoring.score_with_service(df, factory)).collect()
    assert [r.sentiment for r in labelled] == ["hate", "NA", "hate"]


def test_service_calls_overlap_are_repeated_and_not_duplicated(spark):
    def factory():
        # Made-up service: it answers once three calls wait, and each text fails at first.
        import threading

        together, seen = threading.Barrier(3, timeout=20), []

        def score(t):
            seen.append(t)
            together.wait()
            if seen.count(t) == 1:
                raise RuntimeError("made-up service failure")
            return float(len(t)) + seen.count(t) / 10
        return score

    rows = [("a",), ("bb",), (None,), ("ccc",), ("a",), ("bb",)]
    df = spark.createDataFrame(rows, "clean_text string").coalesce(1)
    found = scoring.score_with_service(df, factory, calls_at_once=3, attempts=2).collect()
    assert [(r.clean_text, r.score) for r in found] == [("a", 1.2), ("bb", 2.2), (None, None), ("ccc", 3.2), ("a", 1.2), ("bb", 2.2)]


def test_scorer_plan_has_no_python(spark):
    df = jobs.score_sentiment(spark, data("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_projected_timestamp(spark):
    df = spark.createDataFrame(
        [("2026-03-02T03:20:53+02:00",), ("2026-03-02T00:00:00.5Z",), ("yesterday",), ("",),
         ("1772409600",), ("2026-03-02T00:00:00Z\n",), ("2026-13-02T00:00:00Z",), ("03/05/2026 10:00",)], "timestamp string")
    for c in ["text", "user_name", "user_id", "user_profile", "video_id", "sentiment"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    rows = routing.project_results(df.withColumn("score", F.lit(0.0))).collect()
    assert str(rows[0].timestamp) == "2026-03-02 01:20:53"
    assert str(rows[1].timestamp) == "2026-03-02 00:00:00.500000"
    assert all(r.timestamp is None for r in rows[2:])


def test_projection_forms(spark):
    df = spark.createDataFrame(
        [("2026-03-02T03:20:53+02:00", "t", None, None, None, "v", None, "NA", {"likes": "3"})],
        "timestamp string, text string, user_name string, user_id string, user_profile string, "
        "video_id string, score double, sentiment string, extras map<string,string>")
    nan = routing.project_results(df, na_as_nan=True).first()
    assert math.isnan(nan.score) and nan.sentiment == "NA"
    wire = routing.project_results(df, wire=True).first()
    assert wire.timestamp == "2026-03-02T03:20:53+02:00" and wire.extras == {"likes": "3"}
