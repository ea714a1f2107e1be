"""Structured Streaming jobs: the moderation stream and its live counts.

Deliveries that share a message_id count once.  Without a horizon this
is exact: the stream keeps every seen id in its state store (use the
RocksDB provider at scale).  With ``dedupe_horizon`` (e.g. '7 days') the
state only spans that much publish time; repeated deliveries carry the
same publish_time, so nothing is lost as long as the source is never
more out of order than the horizon.

No watermark, window or content deduplication is applied to comment
times: a late or old comment is moderated like a new one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from modwarden.functions.timestamps import parse_comment_time
from modwarden.operators.messages import decode_comments
from modwarden.operators.routing import HATE_THRESHOLD
from modwarden.plans.moderation import ModerationSinks, Scorer, moderate_into_sinks, score_comments
from modwarden.sources import topics
from modwarden.sources.sinks import write_batch
from modwarden.streaming.summaries import Summaries


def unique_messages(stream: DataFrame, dedupe_horizon: str | None = None) -> DataFrame:
    """Drop repeated deliveries of a message_id across the whole stream."""
    if dedupe_horizon:
        return stream.withWatermark("publish_time", dedupe_horizon).dropDuplicatesWithinWatermark(["message_id"])
    return stream.dropDuplicates(["message_id"])


def start_query(frame, checkpoint: str, trigger: dict | None, output_mode: str | None = None) -> StreamingQuery:
    writer = frame.option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


def moderate_stream(
    messages: DataFrame,
    scorer: Scorer,
    sinks: ModerationSinks,
    checkpoint: str,
    threshold: float = HATE_THRESHOLD,
    trigger: dict | None = None,
    dedupe_horizon: str | None = None,
    ledger: str | None = None,
) -> StreamingQuery:
    """Continuously moderate the input topic into the flagged table, alert topic and normal table.

    Each micro-batch is decoded (rejects go to the quarantine), cleaned,
    scored once, labelled and written to every sink by
    :func:`modwarden.plans.moderation.moderate_into_sinks`, keyed by the
    batch id: a batch replayed after a restart overwrites its own table
    partitions, so table rows are neither lost nor repeated.

    ``ledger`` names a table that gets one row per batch once its table rows are complete: how
    many it added and rejected, and how long after their publication (:func:`batch_figures`).
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        moderate_into_sinks(decode_comments(batch, dedupe=False), scorer, sinks, batch_id, threshold)
        if ledger:
            staged = batch.sparkSession.read.parquet(f"{sinks.staging}/batch_id={batch_id}")
            write_batch(batch_figures(staged, time.time_ns() // 1000), ledger, batch_id)

    frame = unique_messages(messages, dedupe_horizon).writeStream.foreachBatch(process)
    return start_query(frame, checkpoint, trigger)


def batch_figures(staged: DataFrame, written_micros: int) -> DataFrame:
    """``rows, rejects, written_at, avg_seconds, max_seconds`` of one batch's scored rows, rejects included.

    The seconds run from a message's publication to ``written_micros``; they are null without rows.
    """
    ok = F.col("error").isNull()
    waited = F.when(ok, written_micros - F.unix_micros("publish_time"))
    return staged.agg(
        F.count_if(ok).alias("rows"), F.count_if(~ok).alias("rejects"),
        F.timestamp_micros(F.lit(written_micros)).alias("written_at"),
        (F.avg(waited) / 1e6).alias("avg_seconds"), (F.max(waited) / 1e6).alias("max_seconds"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per batch of :func:`moderate_stream`; a replayed batch has replaced its own."""
    return spark.read.parquet(ledger).select(F.col("batch_id").cast("long").alias("batch_id"), "rows", "rejects", "written_at",
                                             "avg_seconds", "max_seconds")


def _log_updates(log: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log, batch_id)
    return process


def latest_rows(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """The current table behind an update log: the newest row per key.

    An aggregation (max over (batch, row)) rather than a window, so a key
    updated in every batch is combined map-side instead of sorted in one task.
    """
    rows = spark.read.parquet(log).withColumn("_b", F.col("batch_id").cast("bigint")).drop("batch_id")
    values = [c for c in rows.columns if c not in keys and c != "_b"]
    newest = rows.groupBy(*keys).agg(F.max(F.struct("_b", *values)).alias("_r"))
    return newest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def flag_counts_by_video_hour_stream(
    messages: DataFrame,
    scorer: Scorer,
    folder: str,
    checkpoint: str,
    threshold: float = HATE_THRESHOLD,
    trigger: dict | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Live comments and hate comments per (video, hour of comment time), kept in ``folder``.

    There is no watermark on comment time, because a comment published days late must still count
    in its own hour.  Each batch is decoded, scored and summed up by itself (see
    :mod:`modwarden.streaming.summaries`), so a lexicon of any size can score it.
    """
    hours = flag_counts(folder)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Rejected messages and unparseable times have no hour; they fall into the null
        # window, which the reader leaves out.  Filtering before the aggregation
        # instead would be inlined into the scan and decode every payload twice.
        scored = score_comments(decode_comments(batch, dedupe=False), scorer, threshold, keep_rejects=True)
        ok = F.col("error").isNull()
        hour = F.floor(F.unix_seconds(parse_comment_time("timestamp")) / 3600)
        hours.add(scored.select("video_id", F.timestamp_seconds(hour * 3600).alias("window_start"),
                                F.timestamp_seconds((hour + 1) * 3600).alias("window_end"), ok.cast("long").alias("comments"),
                                (ok & (F.col("sentiment") == "hate")).cast("long").alias("hate")), batch_id)

    return start_query(unique_messages(messages, dedupe_horizon).writeStream.foreachBatch(process), checkpoint, trigger)


def flag_counts(folder: str) -> Summaries:
    return Summaries(folder, ("video_id", "window_start", "window_end"), {"comments": "sum", "hate": "sum"})


def read_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``video_id, window_start, window_end, comments, hate``: the current counts."""
    return flag_counts(folder).read(spark).where("window_start IS NOT NULL")


def collect_alerts_stream(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                          resend_horizon: str | None = None) -> StreamingQuery:
    """Consume the alert topic into ``table``: one typed row per flagged message.

    The moderation stream sends an alert again when it restarts in the middle of a batch.  Alerts
    with the key of an earlier one are left out; with ``resend_horizon`` (e.g. '1 day') keys are
    only remembered that long.
    """
    alerts = topics.keyed_alerts(records)
    if resend_horizon:
        alerts = alerts.withWatermark("sent_at", resend_horizon).dropDuplicatesWithinWatermark(["message_id"])
    else:
        alerts = alerts.dropDuplicates(["message_id"])
    return start_query(alerts.writeStream.foreachBatch(_log_updates(table)), checkpoint, trigger)


def alert_counts_by_video_stream(
    alerts: DataFrame,
    log: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Live alert counts per video from the alert topic.

    Two stateful queries share the topic: one keeps alerts and first/last
    alert time per video, the other keeps distinct (video, account) pairs
    and counts them per video.  Both write changed videos to their own
    update log under ``log``; :func:`read_alert_counts` joins the newest
    rows.  State is bounded by videos and distinct pairs, never by the
    number of alerts.
    """
    ts = parse_comment_time("timestamp")
    per_video = alerts.groupBy("video_id").agg(
        F.count("*").alias("alerts"), F.min(ts).alias("first_at"), F.max(ts).alias("last_at")
    )
    users = (
        alerts.where(F.col("user_id").isNotNull())
        .select("video_id", "user_id")
        .dropDuplicates(["video_id", "user_id"])
        .groupBy("video_id").agg(F.count("*").alias("users"))
    )
    base = checkpoint.rstrip("/")
    return [
        start_query(per_video.writeStream.foreachBatch(_log_updates(f"{log}/alerts")), f"{base}/alerts", trigger, "update"),
        start_query(users.writeStream.foreachBatch(_log_updates(f"{log}/users")), f"{base}/users", trigger, "update"),
    ]


def read_alert_counts(spark: SparkSession, log: str) -> DataFrame:
    """``video_id, alerts, users, first_at, last_at``: the current alert counts table."""
    a = latest_rows(spark, f"{log}/alerts", ["video_id"])
    try:
        u = latest_rows(spark, f"{log}/users", ["video_id"])
    except AnalysisException:
        # No alert carried an account yet, so the users log has no files.
        u = spark.createDataFrame([], "video_id string, users bigint")
    return a.join(u, a["video_id"].eqNullSafe(u["video_id"]), "left").select(
        a["video_id"], "alerts", F.coalesce(u["users"], F.lit(0)).cast("bigint").alias("users"),
        "first_at", "last_at",
    )
