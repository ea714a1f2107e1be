
from pyspark.sql import functions as F

from paths import data
from modwarden import jobs
from modwarden.plans import moderation
from modwarden.plans.moderation import ModerationSinks
from modwarden.sources import topics
from modwarden.sources.sinks import read_result_table
from modwarden.sources.tables import read_table
from modwarden.streaming import moderate as live

ONCE = {"availableNow": True}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_read_comment_stream_returns_every_stored_row(spark):
    got = jobs.read_comment_stream(spark, data("odd"))
    stored = read_table(spark, data("odd"), "comment_messages")
    assert _rows(got) == _rows(stored)


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    folder = data("odd")
    scorer = moderation.lexicon_scorer(read_table(spark, folder, "lexicon_terms"))
    # Copy the topic into a folder of its own so that a second file can arrive later.
    topic = f"{scratch}/topic"
    raw = read_table(spark, folder, "comment_messages")
    first, second = raw.where(F.col("message_id") % 2 == 0), raw.where(F.col("message_id") % 2 == 1)
    first.write.parquet(f"{topic}/part=1")
    sinks = ModerationSinks.under(f"{scratch}/out")
    ck = f"{scratch}/checkpoint"

    def run():
        stream = topics.read_comment_stream(spark, topic, options={"recursiveFileLookup": "true"})
        live.moderate_stream(stream, scorer, sinks, ck, trigger=ONCE).awaitTermination()

    run()
    second.write.parquet(f"{topic}/part=2")
    run()
    run()  # nothing new: must add no rows
    staged = moderation.read_staged(spark, sinks).drop("table_name")
    streamed = moderation.routed_results(staged)
    batch = jobs.moderate_batch(spark, folder)
    assert streamed.count() == batch.count()
    assert _rows(streamed) == _rows(batch)
    flagged = read_result_table(spark, sinks.flagged_table)
    normal = read_result_table(spark, sinks.normal_table)
    assert flagged.count() == batch.where("table_name = 'hate_comments'").count()
    assert normal.count() == batch.where("table_name = 'normal_comments'").count()
    assert set(flagged.columns) == {"timestamp", "text", "user_name", "user_id", "user_profile", "video_id",
                                    "score", "sentiment"}
    rejects = spark.read.parquet(sinks.rejects)
    assert rejects.count() + batch.count() == raw.select("message_id").distinct().count()
    alerts = topics.read_messages(spark, sinks.alert_topic)
    assert alerts.count() == flagged.count()


def test_replayed_batch_replaces_itself(spark, scratch):
    folder = data("sf0.001")
    scorer = moderation.lexicon_scorer(read_table(spark, folder, "lexicon_terms"))
    sinks = ModerationSinks.under(scratch)
    msgs = read_table(spark, folder, "comment_messages")
    moderation.moderate_batch(msgs, scorer, sinks, batch_id="b1")
    n1 = read_result_table(spark, sinks.normal_table).count()
    moderation.moderate_batch(msgs, scorer, sinks, batch_id="b1")
    assert read_result_table(spark, sinks.normal_table).count() == n1


def test_live_counts_equal_batch_counts(spark):
    folder = data("odd")
    live_counts = jobs.stream_flag_counts_by_video_hour(spark, folder)
    rows = jobs._results(spark, folder).where(F.col("timestamp").isNotNull())
    batch = rows.groupBy("video_id", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count("*").alias("comments"), F.count_if(F.col("sentiment") == "hate").cast("bigint").alias("hate")
    ).select("video_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "comments", "hate")
    assert _rows(live_counts.select(*batch.columns)) == _rows(batch)


def test_alert_consumer_and_counts(spark):
    folder = data("odd")
    alerts = jobs.read_flagged_stream(spark, folder)
    hate = jobs._scored(spark, folder).where("sentiment = 'hate'")
    cols = ["timestamp", "text", "user_name", "user_id", "user_profile", "video_id", "score", "sentiment"]
    assert _rows(alerts.select(*cols)) == _rows(hate.select(*cols))
    counts = {r.video_id: r for r in jobs.alert_counts_by_video_stream(spark, folder).collect()}
    from modwarden.functions.timestamps import parse_comment_time
    exp = hate.groupBy("video_id").agg(
        F.count("*").alias("alerts"), F.countDistinct("user_id").alias("users"),
        F.min(parse_comment_time("timestamp")).alias("first_at"),
        F.max(parse_comment_time("timestamp")).alias("last_at")).collect()
    assert len(exp) == len(counts)
    for e in exp:
        g = counts[e.video_id]
        assert (g.alerts, g.users, g.first_at, g.last_at) == (e.alerts, e.users, e.first_at, e.last_at)


def test_command_line_batch_run(spark, scratch):
    from modwarden import cli

    folder = data("sf0.001")
    cli.main(["moderate-batch", "--input", f"{folder}/comment_messages.parquet",
              "--lexicon", f"{folder}/lexicon_terms.parquet", "--out", scratch, "--threshold", "-0.6"])
    cli.main(["moderate-batch", "--input", f"{folder}/comment_messages.parquet",
              "--lexicon", f"{folder}/lexicon_terms.parquet", "--out", scratch])
    tables = read_result_table(spark, f"{scratch}/hate_comments").count() + read_result_table(
        spark, f"{scratch}/normal_comments").count()
    assert tables == jobs.moderate_batch(spark, folder).count()


def test_command_line_stream_run(spark, scratch):
    from modwarden import cli

    folder = data("sf0.001")
    args = ["moderate-stream", "--topic", folder, "--glob", "comment_messages.parquet",
            "--lexicon", f"{folder}/lexicon_terms.parquet", "--out", f"{scratch}/out",
            "--checkpoint", f"{scratch}/checkpoint", "--once"]
    cli.main(args)
    cli.main(args)  # a restart on the same checkpoint finds nothing new
    staged = moderation.read_staged(spark, ModerationSinks.under(f"{scratch}/out"))
    assert staged.count() == jobs.moderate_batch(spark, folder).count()


def test_stream_reads_a_table_of_part_files(spark, scratch):
    stored = read_table(spark, data("sf0.001"), "comment_messages")
    stored.repartition(3).write.parquet(f"{scratch}/comment_messages.parquet")
    assert jobs.read_comment_stream(spark, scratch).count() == stored.count()


def test_batches_replace_themselves_whole(spark, scratch):
    stored, scorer = read_table(spark, data("sf0.001"), "comment_messages"), moderation.lexicon_scorer(
        read_table(spark, data("sf0.001"), "lexicon_terms"))
    sinks = ModerationSinks.under(scratch)
    total = moderation.moderate_batch(stored, scorer, sinks).count()
    for rows, threshold, expected in ((stored, -2.0, total), (stored.limit(0), -0.6, 0)):
        moderation.moderate_batch(rows, scorer, sinks, threshold=threshold)
        tables = [spark.read.schema("text string").parquet(t) for t in (sinks.flagged_table, sinks.normal_table)]
        assert [t.count() for t in tables] == [0, expected]


def test_queue_records_become_messages_and_alerts(spark):
    records = spark.createDataFrame([(1, 7, None, bytearray(b'{"text":"hi","score":-0.7}'))],
                                    "partition int, offset long, timestamp timestamp, value binary")
    message = topics.queue_messages(records).first()
    assert message.message_id == (1 << 47) + 7 and message.data == records.first().value
    assert topics.parse_alerts(records).first().score == -0.7
