"""Which hate alerts still wait for a moderator, and what was decided about the others.

Two streams, comments and reviews, are each summed up per message and batch.  Neither waits for
the other: the status of an alert is put together when it is read, so a review counts however long
before or after its alert it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modwarden.operators.messages import decode_comments
from modwarden.operators.reviews import valid_reviews
from modwarden.operators.routing import HATE_THRESHOLD
from modwarden.plans.moderation import Scorer, score_comments
from modwarden.streaming.moderate import start_query, unique_messages
from modwarden.streaming.summaries import Summaries


def _alerts(folder: str) -> Summaries:
    return Summaries(f"{folder}/alerts", ("message_id",), {"video_id": "max", "publish_time": "max"})


def _reviews(folder: str) -> Summaries:
    return Summaries(f"{folder}/reviews", ("message_id",), {"reviews": "sum", "first_reviewed_at": "min", "last": "max"})


def alert_status_streams(
    messages: DataFrame,
    reviews: DataFrame,
    scorer: Scorer,
    folder: str,
    checkpoint: str,
    threshold: float = HATE_THRESHOLD,
    trigger: dict | None = None,
    dedupe_horizon: str | None = None,
) -> list[StreamingQuery]:
    """Keep the status of every hate alert up to date in ``folder``; :func:`read_alert_status` reads it."""

    def note_alerts(batch: DataFrame, batch_id: int) -> None:
        scored = score_comments(decode_comments(batch, dedupe=False), scorer, threshold, keep_rejects=True)
        # kept, so that the filter on the label does not score the batch a second time
        kept = scored.select("message_id", "video_id", "publish_time", "sentiment").persist()
        _alerts(folder).add(kept.where("sentiment = 'hate'"), batch_id)
        kept.unpersist()

    def note_reviews(batch: DataFrame, batch_id: int) -> None:
        _reviews(folder).add(valid_reviews(batch).select(
            "message_id", F.lit(1).cast("long").alias("reviews"), F.col("reviewed_at").alias("first_reviewed_at"),
            F.struct("reviewed_at", "label_id", "label").alias("last")), batch_id)

    return [start_query(unique_messages(messages, dedupe_horizon).writeStream.foreachBatch(note_alerts), f"{checkpoint}/alerts", trigger),
            start_query(reviews.writeStream.foreachBatch(note_reviews), f"{checkpoint}/reviews", trigger)]


def read_alert_status(spark: SparkSession, folder: str) -> DataFrame:
    """``message_id, video_id, publish_time, reviews, first_reviewed_at, wait_seconds, decision`` of every alert.

    The decision is the latest valid one; an alert without any has 0 reviews and nulls.
    """
    waited = (F.unix_micros("first_reviewed_at") - F.unix_micros("publish_time")) / 1e6
    return _alerts(folder).read(spark).join(_reviews(folder).read(spark), "message_id", "left").select(
        "message_id", "video_id", "publish_time", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "first_reviewed_at", waited.alias("wait_seconds"), F.col("last.label").alias("decision"))
