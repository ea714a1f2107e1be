import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import models
from paths import data
from modwarden import jobs
from modwarden.plans import reports
from modwarden.sources.tables import read_table

FOLDER = "odd"


@pytest.fixture(scope="module")
def results(spark):
    return jobs._results(spark, data(FOLDER)).toPandas()


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_flagged_share_by_video(spark, results):
    got = {_key(r.video_id): r for r in jobs.flagged_share_by_video(spark, data(FOLDER)).collect()}
    g = results.assign(v=results.video_id.map(_key)).groupby("v")
    assert len(got) == g.ngroups
    for v, df in g:
        r = got[v]
        assert r.comments == len(df) and r.hate == (df.sentiment == "hate").sum()
        assert r.normal == (df.sentiment == "normal").sum() and r.na == (df.sentiment == "NA").sum()
        assert r.hate_share == r.hate / r.comments


def test_flagged_share_by_author_and_video(spark, results):
    got = jobs.flagged_share_by_author_and_video(spark, data(FOLDER)).collect()
    rows = results.assign(v=results.video_id.map(_key), h=results.sentiment == "hate")
    by_pair = rows[rows.user_id.notna()].groupby(["user_id", "v"]).h
    by_author, by_video = rows.groupby("user_id").h.mean(), rows.groupby("v").h.mean()
    want = {k: (len(h), h.sum(), h.mean(), by_author[k[0]], by_video[k[1]]) for k, h in by_pair}
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(want[r.user_id, _key(r.video_id)])


def test_flagged_share_counts_comments_without_account_or_video(spark):
    rows = [("a", "v", "hate"), ("a", None, "normal"), (None, "v", "NA"), ("b", None, "hate")]
    found = reports.flagged_share_by_author_and_video(
        spark.createDataFrame(rows, "user_id string, video_id string, sentiment string"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", "v", 1, 1, 1.0, 0.5, 0.5), ("a", None, 1, 0, 0.0, 0.5, 0.5), ("b", None, 1, 1, 1.0, 1.0, 0.5)}


def test_top_flagged_authors_and_history(spark, results):
    rows = results[results.user_id.notna()]
    per = rows.groupby("user_id").agg(hate=("sentiment", lambda s: (s == "hate").sum()), comments=("sentiment", "size"))
    per = per[per.hate > 0].reset_index()
    per["neg"] = -per.hate
    exp = per.sort_values(["neg", "user_id"]).head(100)
    got = jobs.top_flagged_authors(spark, data(FOLDER)).orderBy("rank").collect()
    assert [(r.user_id, r.hate, r.comments) for r in got] == list(zip(exp.user_id, exp.hate, exp.comments))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    hist = {r.user_id: r for r in jobs.user_flag_history(spark, data(FOLDER)).collect()}
    assert set(hist) == set(per.user_id)
    for u, df in rows[rows.user_id.isin(per.user_id)].groupby("user_id"):
        h = df[df.sentiment == "hate"]
        assert hist[u].videos == h.video_id.dropna().nunique()
        assert hist[u].comments == len(df)


def test_sketches_within_bounds(spark, results):
    users = {_key(r.video_id): r for r in jobs.approx_distinct_commenters_per_video(spark, data(FOLDER)).collect()}
    for v, df in results.assign(v=results.video_id.map(_key)).groupby("v"):
        exact = df.user_id.dropna().nunique()
        tol = 2 if exact < 20 else 0.1 * exact
        assert abs(users[v].users - exact) <= tol and users[v].comments == len(df)
    q = {_key(r.video_id): r for r in jobs.score_quantiles_per_video(spark, data(FOLDER)).collect()}
    scored = results[results.score.notna()]
    for v, df in scored.assign(v=scored.video_id.map(_key)).groupby("v"):
        s = np.sort(df.score.to_numpy())
        n = len(s)
        for quant, val in [(0.5, q[v].p50), (0.9, q[v].p90), (0.99, q[v].p99)]:
            ranks = np.nonzero(s == val)[0] + 1
            target = math.ceil(quant * n)
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1


def test_flag_counts_by_hour(spark, results):
    got = {(str(r.hour), r.sentiment): r.comments for r in jobs.flag_counts_by_hour(spark, data(FOLDER)).collect()}
    h = results.timestamp.dt.floor("h").astype(str).replace("NaT", "None")
    exp = results.assign(h=h).groupby(["h", "sentiment"]).size()
    assert {(k[0], k[1]): v for k, v in exp.items()} == got


def test_reject_reasons_and_lag(spark):
    raw = read_table(spark, data(FOLDER), "comment_messages").toPandas().drop_duplicates("message_id")
    reasons = raw.data.map(lambda d: models.decode(bytes(d))[0])
    got = {r.reason: r.messages for r in jobs.reject_reason_counts(spark, data(FOLDER)).collect()}
    assert got == {k: int((reasons == k).sum()) for k in ["bad_utf8", "bad_json", "not_object", "no_text"]}
    lag = {r.day: r for r in jobs.publish_lag_by_day(spark, data(FOLDER)).collect()}
    assert sum(r.messages for r in lag.values()) <= int(reasons.isna().sum())
    for r in lag.values():
        assert r.lag_p50 <= r.max_lag and r.lag_p99 <= r.max_lag


def test_lexicon_term_hits(spark):
    terms = read_table(spark, data(FOLDER), "lexicon_terms").collect()
    lex = models.lexicon([(t.term, t.weight, t.active) for t in terms])
    cleaned = jobs.clean_comments(spark, data(FOLDER)).collect()
    got = {r.term: r for r in jobs.lexicon_term_hits(spark, data(FOLDER)).collect()}
    assert set(got) == set(lex)
    for term, w in lex.items():
        occ = [models.letter_tokens(r.clean_text).count(term) for r in cleaned]
        assert got[term].weight == w
        assert got[term].occurrences == sum(occ) and got[term].messages == sum(1 for o in occ if o)


def test_repeated_texts(spark):
    cleaned = jobs.clean_comments(spark, data(FOLDER)).toPandas()
    dec = jobs.decode_comments(spark, data(FOLDER)).select("message_id", "user_id").toPandas()
    df = cleaned.merge(dec, on="message_id")
    df = df[df.clean_text != ""]
    g = df.groupby("clean_text").agg(messages=("message_id", "nunique"), users=("user_id", "nunique")).reset_index()
    g["neg"] = -g.messages
    exp = g.sort_values(["neg", "clean_text"]).head(50)
    got = jobs.repeated_comment_texts(spark, data(FOLDER)).orderBy("rank").collect()
    assert [(r.clean_text, r.messages, r.users) for r in got] == list(zip(exp.clean_text, exp.messages, exp.users))


def test_reviews_agreement_and_sweep(spark):
    folder = data(FOLDER)
    labels = jobs._review_labels(spark, folder).toPandas()
    scored = jobs._scored(spark, folder).where("error IS NULL").select("message_id", "score", "sentiment").toPandas()
    df = scored.merge(labels, on="message_id")
    got = {(r.review_label, r.sentiment): r.messages for r in jobs.scorer_agreement_with_reviews(spark, folder).collect()}
    assert got == {k: v for k, v in df.groupby(["review_label", "sentiment"]).message_id.nunique().items()}
    sweep = {r.threshold: r for r in jobs.threshold_sweep(spark, folder).collect()}
    assert len(sweep) == 11
    for t, r in sweep.items():
        pred, pos = df.score <= t, df.review_label == "hate"
        assert (r.tp, r.fp, r.fn, r.tn) == ((pred & pos).sum(), (pred & ~pos).sum(), (~pred & pos).sum(), (~pred & ~pos).sum())


def test_flagged_share_by_keyword(spark, results):
    got = {r.keyword: r for r in jobs.flagged_share_by_keyword(spark, data(FOLDER)).collect()}
    top = jobs.take_top_videos(spark, data(FOLDER)).toPandas()
    top = top[top.video_id.notna()]
    top["kw"] = top.keyword.map(lambda k: " ".join(k.split()).lower())
    for kw, df in top.groupby("kw"):
        vids = set(df.video_id)
        rows = results[results.video_id.isin(vids)]
        r = got[kw]
        assert r.videos == len(vids) and r.comments == len(rows) and r.hate == (rows.sentiment == "hate").sum()
    assert len(got) == top.kw.nunique()


def test_publish_lag_against_pandas(spark):
    dec = jobs.decode_comments(spark, data(FOLDER)).where("error IS NULL").select("publish_time", "timestamp")
    from modwarden.functions.timestamps import parse_comment_time
    from pyspark.sql import functions as F
    df = dec.select("publish_time", parse_comment_time("timestamp").alias("ts")).where("ts IS NOT NULL").toPandas()
    df["lag"] = (df.publish_time - df.ts).dt.total_seconds()
    df["day"] = df.publish_time.dt.date
    got = {r.day: r for r in jobs.publish_lag_by_day(spark, data(FOLDER)).collect()}
    assert len(got) == df.day.nunique()
    for day, g in df.groupby("day"):
        r = got[day]
        s = np.sort(g.lag.to_numpy())
        n = len(s)
        assert r.messages == n and abs(r.max_lag - s[-1]) < 1e-6
        for q, val in [(0.5, r.lag_p50), (0.99, r.lag_p99)]:
            ranks = np.nonzero(np.isclose(s, val, atol=1e-6))[0] + 1
            assert len(ranks) and min(abs(ranks - math.ceil(q * n))) <= 0.01 * n + 1


def test_review_queue_and_reviewer_agreement(spark):
    folder = data(FOLDER)
    raw_reviews = read_table(spark, folder, "review_labels").toPandas()
    chances = {r.message_id: r.p_hate for r in jobs.train_hate_classifier(spark, folder).collect()}
    expected = {i: abs(1 - 2 * p) for i, p in chances.items() if 0.4 <= p <= 0.6 and i not in set(raw_reviews.message_id)}
    got = jobs.review_queue(spark, folder).collect()
    assert {r.message_id: r.distance for r in got} == pytest.approx(expected, abs=1e-6) and len(got) == len(expected) > 0
    assert all(r.sentiment == ("hate" if chances[r.message_id] >= 0.5 else "normal") for r in got)
    final = jobs._review_labels(spark, folder).toPandas()
    v = raw_reviews.assign(label=raw_reviews.label.str.strip().str.lower())
    v = v[v.label.isin(["hate", "normal"])].merge(final, on="message_id")
    exp = v.assign(a=v.label == v.review_label).groupby("reviewer").a.agg(["size", "sum"])
    agree = {r.reviewer: r for r in jobs.reviewer_agreement(spark, folder).collect()}
    assert set(agree) == set(exp.index)
    for reviewer, row in exp.iterrows():
        assert (agree[reviewer].reviews, agree[reviewer].agree) == (row["size"], row["sum"])


def test_hours_and_days_are_utc_in_any_session(spark):
    rows = spark.sql("SELECT timestamp '2026-03-02 23:40:00 UTC' AS timestamp, 'hate' AS sentiment, "
                     "timestamp '2026-03-02 23:50:00 UTC' AS publish_time")
    late = rows.select("publish_time", F.lit("2026-03-02T23:40:00Z").alias("timestamp"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hour = reports.flag_counts_by_hour(rows).select(F.unix_seconds("hour")).first()[0]
        day = reports.publish_lag_by_day(late).select(F.col("day").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hour % 86400 == 23 * 3600 and day == "2026-03-02"


def test_suggested_terms_against_python(spark):
    found = {r.term: tuple(r)[1:] for r in jobs.suggest_lexicon_terms(spark, data(FOLDER)).collect()}
    cleaned = {r.message_id: r.clean_text for r in jobs.clean_comments(spark, data(FOLDER)).collect()}
    labels = {r.message_id: r.review_label for r in jobs._review_labels(spark, data(FOLDER)).collect()}
    known = {r.term for r in jobs._scorer(spark, data(FOLDER)).lexicon.collect()}
    counts = {}
    for message, label in labels.items():
        text = cleaned.get(message) or ""
        for word in set("".join(c if c.isalpha() else " " for c in text).split()) - known:
            counts.setdefault(word, {"hate": 0, "normal": 0})[label] += 1
    assert found == {w: (n["hate"], n["normal"], n["hate"] / (n["hate"] + n["normal"])) for w, n in counts.items()}
    assert found
