"""Tables that streams keep up to date: order of arrival, replays and restarts must not matter."""

import random
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from modwarden import jobs
from modwarden.plans import moderation
from modwarden.plans.moderation import ModerationSinks
from modwarden.sources import topics
from modwarden.sources.tables import read_table
from modwarden.streaming import alert_reviews, bursts
from modwarden.streaming import moderate as live
from modwarden.streaming.summaries import Summaries
from paths import data

ONCE = {"availableNow": True}


def brute_bursts(rows, gap=3600):
    """``video, first second, last second, comments, users`` of (video, user, second) rows."""
    out = []
    for video in {v for v, _, _ in rows}:
        run = []
        for second, user in sorted(((s, u) for v, u, s in rows if v == video), key=lambda r: r[0]) + [(float("inf"), None)]:
            if run and second - run[-1][0] >= gap:
                out.append((video, run[0][0], run[-1][0], len(run), len({u for _, u in run} - {None})))
                run = []
            run.append((second, user))
    return sorted(out)


def burst_rows(df):
    return sorted((r.video_id, r.a, r.b, r.hate, r.users) for r in df.select(
        "video_id", F.unix_seconds("started_at").alias("a"), F.unix_seconds("ended_at").alias("b"), "hate", "users").collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_bursts_do_not_depend_on_the_order_of_arrival(spark, scratch, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), rng.choice(["u", "v", "w", None]), rng.randrange(60) * 1199) for _ in range(90)]
    rows += [("c", "u", -3600), ("c", "u", 0), ("d", None, 5), ("d", None, 3604), ("d", "u", 7204)]
    rng.shuffle(rows)
    table = bursts.activity(f"{scratch}/{seed}")
    table = Summaries(table.folder, table.keys, table.merges, merge_every=3)
    for batch in range(8):
        frame = spark.createDataFrame(rows[batch::8], "video_id string, user_id string, s long")
        for _ in range(1 + batch % 2):  # every other batch is replayed
            table.add(bursts.cells_of(frame.withColumn("timestamp", F.timestamp_seconds("s"))), batch)
    assert burst_rows(bursts.find_bursts(table.read(spark))) == brute_bursts(rows)


def run_in_batches(spark, scratch, start):
    """Feed the odd topic in three parts, the late ones first, with a restart in between."""
    raw = read_table(spark, data("odd"), "comment_messages")
    for part in (2, 0, 1):
        raw.where(F.pmod("message_id", F.lit(3)) == part).write.parquet(f"{scratch}/topic/part={part}")
        start(topics.read_comment_stream(spark, f"{scratch}/topic", options={"recursiveFileLookup": "true"})).awaitTermination()


def test_burst_stream_equals_the_moderated_backlog(spark, scratch):
    scorer = moderation.lexicon_scorer(read_table(spark, data("odd"), "lexicon_terms"))
    run_in_batches(spark, scratch, lambda s: bursts.hate_bursts_stream(s, scorer, f"{scratch}/t", f"{scratch}/c", trigger=ONCE))
    hate = jobs.moderate_batch(spark, data("odd")).where("sentiment = 'hate' AND video_id IS NOT NULL AND timestamp IS NOT NULL")
    rows = [tuple(r) for r in hate.select("video_id", "user_id", F.unix_micros("timestamp") / 1e6).collect()]
    found = bursts.read_bursts(spark, f"{scratch}/t").select(
        "video_id", (F.unix_micros("started_at") / 1e6), (F.unix_micros("ended_at") / 1e6), "hate", "users")
    assert sorted(tuple(r) for r in found.collect()) == brute_bursts(rows)


def test_ledger_adds_up_and_a_replay_replaces_its_row(spark, scratch):
    scorer = moderation.lexicon_scorer(read_table(spark, data("odd"), "lexicon_terms"))
    sinks = ModerationSinks.under(f"{scratch}/out")
    run_in_batches(spark, scratch, lambda s: live.moderate_stream(s, scorer, sinks, f"{scratch}/c", trigger=ONCE, ledger=f"{scratch}/l"))
    decoded = jobs.decode_comments(spark, data("odd"))
    rows = live.read_ledger(spark, f"{scratch}/l").collect()
    assert len(rows) == 3
    assert sum(r.rows for r in rows) == decoded.where("error IS NULL").count()
    assert sum(r.rejects for r in rows) == decoded.where("error IS NOT NULL").count()
    first = min(r.written_at.replace(tzinfo=timezone.utc).timestamp() - r.max_seconds for r in rows)
    published = decoded.where("error IS NULL").agg(F.min(F.unix_micros("publish_time")) / 1e6).first()[0]
    assert first == pytest.approx(published, abs=1e-4)
    empty = live.batch_figures(spark.read.parquet(f"{sinks.staging}/batch_id=0").limit(0), 0).first()
    assert (empty.rows, empty.rejects, empty.avg_seconds, empty.max_seconds) == (0, 0, None, None)


def test_small_files_share_a_batch(spark, scratch):
    read_table(spark, data("sf0.001"), "comment_messages").repartition(6).write.parquet(f"{scratch}/comment_messages.parquet")
    read_table(spark, data("sf0.001"), "lexicon_terms").write.parquet(f"{scratch}/lexicon_terms.parquet")
    [batch] = jobs.moderation_latency_by_batch(spark, scratch).collect()
    assert batch.rows == jobs.decode_comments(spark, scratch).where("error IS NULL").count()
    one_by_one = topics.read_comment_stream(spark, f"{scratch}/comment_messages.parquet", max_bytes_per_trigger=1)
    query = one_by_one.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c").trigger(**ONCE).start(f"{scratch}/copy")
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 5


def test_live_counts_with_a_large_lexicon_equal_the_small_one(spark, scratch):
    lexicon = read_table(spark, data("odd"), "lexicon_terms")
    filler = spark.range(60_000).select(F.concat(F.lit("filler"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("term"),
                                        F.lit(-1).alias("weight"), F.lit(True).alias("active"))
    large = moderation.lexicon_scorer(lexicon.select("term", "weight", "active").unionByName(filler))
    run_in_batches(spark, scratch, lambda s: live.flag_counts_by_video_hour_stream(s, large, f"{scratch}/t", f"{scratch}/c", trigger=ONCE))
    expected = jobs.stream_flag_counts_by_video_hour(spark, data("odd"))
    assert sorted(map(repr, live.read_flag_counts(spark, f"{scratch}/t").collect())) == sorted(map(repr, expected.collect()))


@pytest.mark.parametrize("reviews_first", [True, False])
def test_alert_status_does_not_depend_on_which_stream_is_ahead(spark, scratch, reviews_first):
    scorer = moderation.lexicon_scorer(spark.createDataFrame([("vile", -5, True)], "term string, weight int, active boolean"))
    payloads = [(1, "vile a"), (2, "vile b"), (3, "kind"), (1, "vile a")]
    messages = spark.createDataFrame(payloads, "message_id long, text string").select(
        "message_id", F.timestamp_seconds(F.col("message_id") * 100).alias("publish_time"),
        F.to_json(F.struct("text", F.lit("v").alias("video_id"))).cast("binary").alias("data"))
    labels = [(1, 1, " HATE ", 150), (2, 1, "normal", 160), (3, 1, "spam", 170), (4, 3, "hate", 10), (5, 1, "hate", 160), (6, 1, "normal", 90)]
    reviews = spark.createDataFrame(labels, "label_id long, message_id long, label string, s long").select(
        "label_id", "message_id", F.lit("r").alias("reviewer"), "label", F.timestamp_seconds("s").alias("reviewed_at"), F.lit(None).cast("string").alias("note"))

    def run():
        topic = topics.read_comment_stream(spark, f"{scratch}/m")
        decisions = spark.readStream.schema(reviews.schema).parquet(f"{scratch}/r")
        for q in alert_reviews.alert_status_streams(topic, decisions, scorer, f"{scratch}/t", f"{scratch}/c", trigger=ONCE):
            q.awaitTermination()

    first = (messages.limit(0), reviews.where("label_id % 2 = 0")) if reviews_first else (messages, reviews.limit(0))
    for m, r in (first, (messages, reviews.where("label_id % 2 = 1") if reviews_first else reviews)):
        m.write.mode("append").parquet(f"{scratch}/m")
        r.write.mode("append").parquet(f"{scratch}/r")
        run()
    found = sorted((r.message_id, r.video_id, r.reviews, r.wait_seconds, r.decision) for r in alert_reviews.read_alert_status(spark, f"{scratch}/t").collect())
    assert found == [(1, "v", 4, -10.0, "hate"), (2, "v", 0, None, None)]
