import json

import pytest
from pyspark.sql import functions as F

import models
from paths import data
from modwarden.operators import messages
from modwarden.sources.tables import read_table

# Made-up payloads, one per accept / reject rule.
PAYLOADS = [
    b'{"text": "hi"}',
    b'{"text": "hi", "likes": 3, "n": {"a": [1, "x"]}}',
    b'{"text": "hi", "score": 9, "sentiment": "x"}',
    b'{"text": "hi", "timestamp": "junk", "user_id": 5}',
    b'  {"text": "caf\\u00e9 \xc3\xa9"}  \n',
    b'{}', b'[1]', b'5', b'null', b'"s"', b'true',
    b'{"text": null}', b'{"text": 5}', b'{"text": ["a"]}', b'{"text": true}',
    b'{bad', b'\xff', b'', b'{"text": "a"} junk', b'[1] x', b'{"text": "cut',
]


def _decode_rows(spark, payloads):
    df = spark.createDataFrame(
        [(i, None, p) for i, p in enumerate(payloads)], "message_id long, publish_time timestamp, data binary"
    )
    return {r.message_id: r for r in messages.decode_comments(df).collect()}


def _check(row, payload):
    err, fields, extras = models.decode(payload)
    assert row.error == err, payload
    if err is None:
        for f in models.COMMENT_FIELDS:
            assert getattr(row, f) == fields[f], (payload, f)
        assert {k: json.loads(v) for k, v in row.extras.items()} == extras
    else:
        assert row.text is None and row.extras is None


def test_made_up_payloads(spark):
    got = _decode_rows(spark, PAYLOADS)
    for i, p in enumerate(PAYLOADS):
        _check(got[i], p)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_messages_match_model(spark, folder):
    raw = read_table(spark, data(folder), "comment_messages")
    payload = {r.message_id: bytes(r.data) for r in raw.collect()}
    rows = messages.decode_comments(raw).collect()
    assert len(rows) == len(payload)  # one row per distinct message_id
    for r in rows:
        _check(r, payload[r.message_id])


def test_encode_round_trip(spark):
    raw = read_table(spark, data("odd"), "comment_messages")
    decoded = messages.accepted(messages.decode_comments(raw))
    scored = decoded.withColumn("score", F.lit(-0.75)).withColumn("sentiment", F.lit("hate"))
    encoded = messages.encode_records(scored)
    back = messages.decode_comments(
        encoded.select("message_id", F.lit(None).cast("timestamp").alias("publish_time"),
                       F.col("value").cast("binary").alias("data"))
    )
    a = {r.message_id: r for r in decoded.collect()}
    for r in back.collect():
        o = a[r.message_id]
        assert r.error is None
        for f in models.COMMENT_FIELDS:
            assert getattr(r, f) == getattr(o, f)
        ex = {k: json.loads(v) for k, v in r.extras.items()}
        assert ex.pop("score") == -0.75 and ex.pop("sentiment") == "hate"
        orig = {k: json.loads(v) for k, v in o.extras.items() if k not in ("score", "sentiment")}
        assert ex == orig
    for r in encoded.limit(50).collect():
        obj = json.loads(r.value)
        assert set(models.COMMENT_FIELDS) <= set(obj)  # nulls written, never omitted


def test_unique_deliveries_both_ways(spark):
    raw = read_table(spark, data("odd"), "comment_messages")
    a = messages.unique_deliveries(raw)
    b = messages.unique_deliveries(raw, max_broadcast_ids=0)
    assert a.count() == b.count() == raw.select("message_id").distinct().count()
    assert sorted(a.collect()) == sorted(b.collect())
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


from hypothesis import given, settings, strategies as st

_scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                     st.floats(allow_nan=False, allow_infinity=False, width=32),
                     st.text(st.characters(blacklist_categories=("Cs",)), max_size=12))
_values = st.recursive(_scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.text(max_size=5), inner, max_size=3)), max_leaves=6)
_members = st.dictionaries(
    st.one_of(st.sampled_from(["text", "timestamp", "user_id", "video_id", "likes", "score"]), st.text(max_size=4)),
    _values, max_size=6)


def _payloads():
    # Made-up payloads: JSON objects and values, sometimes escaped, cut off or byte-corrupted.
    doc = st.one_of(_members, _values).flatmap(
        lambda v: st.sampled_from([True, False]).map(lambda ascii_only: json.dumps(v, ensure_ascii=ascii_only)))
    raw = doc.map(lambda s: s.encode("utf-8"))
    cut = st.tuples(raw, st.integers(0, 40)).map(lambda t: t[0][: max(0, len(t[0]) - t[1])])
    junk = st.tuples(raw, st.binary(min_size=1, max_size=3)).map(lambda t: t[0] + t[1])
    return st.one_of(raw, raw, cut, junk)


@settings(max_examples=15, deadline=None)
@given(st.lists(_payloads(), min_size=1, max_size=30))
def test_random_payloads_match_model(spark, payloads):
    got = _decode_rows(spark, payloads)
    for i, p in enumerate(payloads):
        _check(got[i], p)


def test_trailing_content_is_rejected(spark):
    # Made-up payloads: a complete value followed by more text.
    glued = [b'{"text": "a"}}', b'{"text": "a"}{"b": 1}', b'{"text": "a"} {"b": 1}', b'{"text": "a"}]',
             b'[1]]', b'5 6', b'true false', b'{"text": "{not a brace}"}', b'{"text": "\\u007b"}',
             b'{"text": "a", "n": [1, {"b": [2]}]}']
    got = _decode_rows(spark, glued)
    for i, p in enumerate(glued):
        _check(got[i], p)


def test_payloads_with_several_values_repeated_names_and_escapes(spark):
    payloads = {  # made-up payloads
        b'{"text":"a"} {"text":"b"}': "bad_json", b'"a" "b"': "bad_json", b'1],[2': "bad_json", b"1,2": "bad_json",
        b'{"text":"a"}]': "bad_json", b"": "bad_json", b"null": "not_object", b" [1] ": "not_object",
        b'{"text":"\\\\u007b"}': None, b'{"text":1,"text":"last"}': None, b' {"text":"}{"}\n': None}
    df = spark.createDataFrame([(i, None, bytearray(p)) for i, p in enumerate(payloads)],
                               "message_id long, publish_time timestamp, data binary")
    found = {r.message_id: (r.error, r.text) for r in messages.decode_comments(df).collect()}
    assert [found[i][0] for i in range(len(payloads))] == list(payloads.values())
    assert [found[i][1] for i in (8, 9, 10)] == ["\\u007b", "last", "}{"]
