"""Raids as they happen: runs of hate comments on one video in quick succession.

Time is cut into cells as long as the greatest gap within a burst.  Comments of one cell always
belong to one burst, and only neighbouring cells can be parts of the same one.  So each batch is
summed up per video, cell and account, late comments fall into the cell of their own time, and a
busy video is spread over its cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modwarden.functions.timestamps import parse_comment_time
from modwarden.operators.messages import decode_comments
from modwarden.operators.routing import HATE_THRESHOLD
from modwarden.plans.moderation import Scorer, score_comments
from modwarden.session import subfolders
from modwarden.sources.sinks import write_batch
from modwarden.streaming.moderate import start_query, unique_messages
from modwarden.streaming.summaries import Summaries

GAP_SECONDS = 3600


#: One batch in so many writes the bursts of all videos.
COMPLETE_EVERY = 50


def _is_complete(batch_id: int) -> bool:
    return batch_id % COMPLETE_EVERY == COMPLETE_EVERY - 1


def activity(folder: str) -> Summaries:
    """Hate comments by video, cell of time and account."""
    return Summaries(folder, ("video_id", "cell", "user_id"), {"hate": "sum", "started_at": "min", "ended_at": "max"})


def cells_of(hate: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row of :func:`activity` per hate comment (``video_id, user_id, timestamp``) with a video and a time."""
    cell = F.floor(F.unix_micros("timestamp") / F.lit(gap_seconds * 1_000_000)).alias("cell")
    return hate.where("video_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "video_id", cell, "user_id", F.lit(1).cast("long").alias("hate"),
        F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"))


def find_bursts(active: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``video_id, started_at, ended_at, hate, users``: the bursts that rows of :func:`activity` make up.

    In a burst each comment comes less than the gap after the one before; a comment on its own is
    a burst too.  ``users`` counts distinct accounts.
    """
    cells = active.groupBy("video_id", "cell").agg(F.min("started_at").alias("first"), F.max("ended_at").alias("last"))
    in_time = Window.partitionBy("video_id").orderBy("cell")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = F.when(pause < gap_seconds * 1_000_000, None).otherwise(F.col("cell"))
    bursts = cells.withColumn("begins", begins).select(
        "video_id", "cell", F.last("begins", ignorenulls=True).over(in_time).alias("burst"))
    return active.join(bursts, ["video_id", "cell"]).groupBy("video_id", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hate").alias("hate"),
        F.count_distinct("user_id").alias("users")).drop("burst")


def hate_bursts_stream(
    messages: DataFrame,
    scorer: Scorer,
    table: str,
    checkpoint: str,
    gap_seconds: int = GAP_SECONDS,
    threshold: float = HATE_THRESHOLD,
    trigger: dict | None = None,
    dedupe_horizon: str | None = None,
) -> StreamingQuery:
    """Keep the table of hate bursts up to date with the comment stream; :func:`read_bursts` reads it.

    Every batch rewrites the bursts of the videos it brought hate comments for, since a late one
    can lengthen a burst or join two; every so often one rewrites all, so that older ones need not be read.
    """
    active = activity(f"{table}/activity")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored = score_comments(decode_comments(batch, dedupe=False), scorer, threshold, keep_rejects=True)
        # kept, so that the filter on the label does not score the batch a second time
        kept = scored.select("video_id", "user_id", parse_comment_time("timestamp").alias("timestamp"), "sentiment").persist()
        new = cells_of(kept.where("sentiment = 'hate'"), gap_seconds)
        active.add(new, batch_id)
        known = active.read(spark, batch_id)
        if not _is_complete(batch_id):
            known = known.join(new.select("video_id").distinct(), "video_id", "left_semi")
        write_batch(find_bursts(known, gap_seconds), f"{table}/bursts", batch_id)
        kept.unpersist()

    return start_query(unique_messages(messages, dedupe_horizon).writeStream.foreachBatch(process), checkpoint, trigger)


def read_bursts(spark: SparkSession, table: str) -> DataFrame:
    """The bursts of every video as the last batch that touched it left them."""
    batches = sorted(int(name.removeprefix("batch_id=")) for name in subfolders(spark, f"{table}/bursts"))
    complete = max(filter(_is_complete, batches), default=0)
    rows = spark.read.option("basePath", f"{table}/bursts").parquet(
        *[f"{table}/bursts/batch_id={i}" for i in batches if i >= complete])
    newest = rows.groupBy("video_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["video_id", "batch_id"]).select("video_id", "started_at", "ended_at", "hate", "users")
