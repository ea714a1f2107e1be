"""Moderation between queue topics, with folders of stored records in place of a queue."""

from pyspark.sql import functions as F

from modwarden.plans import moderation
from modwarden.plans.moderation import ModerationSinks
from modwarden.sources import topics
from modwarden.streaming import moderate as live

ONCE = {"availableNow": True}


def records(spark, rows):
    """Made-up queue records of (key, value) pairs."""
    return spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "key string, value string, offset long").select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("in").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.timestamp_seconds("offset").alias("timestamp"))


def test_equal_keys_are_one_message_and_alerts_keep_them(spark, scratch):
    hate, kind = '{"text": "vile you", "x": 1}', '{"text": "hello"}'
    lexicon = spark.createDataFrame([("vile", -5, True)], "term string, weight int, active boolean")
    sinks = ModerationSinks.under(f"{scratch}/out")
    sinks.alert_format = "parquet"

    def run(rows):
        records(spark, rows).write.mode("append").parquet(f"{scratch}/in")
        source = topics.queue_messages(topics.read_queue(spark, f"{scratch}/in", "parquet"))
        live.moderate_stream(source, moderation.lexicon_scorer(lexicon), sinks, f"{scratch}/c", trigger=ONCE).awaitTermination()
        alerts = topics.read_queue(spark, sinks.alert_topic, "parquet")
        live.collect_alerts_stream(alerts, f"{scratch}/alerts", f"{scratch}/consumer", ONCE).awaitTermination()
        found = moderation.with_alerts(moderation.read_staged(spark, sinks), spark.read.parquet(f"{scratch}/alerts"))
        return sorted((r.message_id, r.sentiment, r.alert_text) for r in found.collect())

    first = run([("a", hate), ("a", hate), ("b", kind), ("bad", "{"), (None, hate), (None, hate)])
    assert first == [("/0/4", "hate", "vile you"), ("/0/5", "hate", "vile you"), ("a", "hate", "vile you"), ("b", "normal", None)]
    assert run([("a", hate), ("c", hate)]) == sorted([*first, ("c", "hate", "vile you")])
    # a restart in the middle of a batch sends its alerts again; the consumer counts them once
    spark.read.parquet(sinks.alert_topic).write.mode("append").parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(sinks.alert_topic)
    assert run([]) == sorted([*first, ("c", "hate", "vile you")])
    assert {r.key.decode() for r in spark.read.parquet(sinks.alert_topic).collect()} == {"a", "c", "/0/4", "/0/5"}
