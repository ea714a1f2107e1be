"""Stored comments kept in step with the platform they come from.

A folder holds the moderated comments, each in the flagged or the normal table, as one whole copy
(``whole/version=N``) and the changes since (``changes/version=N``).  A sync writes only what
changed, in a single job: readers see all of it or nothing.  :func:`compact` folds the changes into
a new whole copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.operators.routing import HATE_THRESHOLD, table_name
from modwarden.plans.harvest import moderate_comments
from modwarden.plans.moderation import Scorer
from modwarden.session import subfolders

COLUMNS = ["comment_id", "video_id", "user_id", "published_at", "text", "score", "sentiment", "table_name"]


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.removeprefix("version=")) for name in subfolders(spark, folder))


def store_comments(comments: DataFrame, scorer: Scorer, folder: str, threshold: float = HATE_THRESHOLD) -> None:
    """Begin ``folder`` with ``comments`` (one row per comment_id), moderated."""
    moderated = moderate_comments(comments, scorer, threshold).withColumn("table_name", table_name())
    moderated.select(*COLUMNS).write.parquet(f"{folder}/whole/version=0")


def read_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The comments of both tables as they stand, with the ``table_name`` each is in."""
    whole = _versions(spark, f"{folder}/whole")[-1]
    stored = spark.read.parquet(f"{folder}/whole/version={whole}")
    later = [f"{folder}/changes/version={v}" for v in _versions(spark, f"{folder}/changes") if v > whole]
    if not later:
        return stored
    changes = spark.read.option("basePath", f"{folder}/changes").parquet(*later)
    newest = changes.groupBy("comment_id").agg(F.max_by(F.struct(*COLUMNS[1:], "change"), "version").alias("c")).select("comment_id", "c.*")
    kept = newest.where("change <> 'deleted'").select(*COLUMNS)
    return stored.join(newest.select("comment_id"), "comment_id", "left_anti").select(*COLUMNS).unionByName(kept)


def sync_source_changes(spark: SparkSession, crawled: DataFrame, scorer: Scorer, folder: str,
                        threshold: float = HATE_THRESHOLD) -> DataFrame:
    """Drop stored comments that are gone from the platform and moderate edited ones again.

    ``crawled`` is a complete new crawl of the stored comments: ``comment_id, text``, one row each.
    Comments that are not stored yet are left to the harvest.  Returns ``comment_id, video_id, change``
    ('deleted' or 'edited'), ``old_sentiment`` and ``new_sentiment`` (null when deleted).
    """
    version = max(_versions(spark, f"{folder}/whole") + _versions(spark, f"{folder}/changes")) + 1
    now = crawled.select("comment_id", F.col("text").alias("new_text"), F.lit(True).alias("exists"))
    change = F.when(F.col("exists").isNull(), "deleted").when(~F.col("text").eqNullSafe(F.col("new_text")), "edited")
    changed = (read_comments(spark, folder).join(now, "comment_id", "left").withColumn("change", change).where("change IS NOT NULL")
               .withColumn("text", F.col("new_text")).withColumnRenamed("sentiment", "old_sentiment"))
    moderated = moderate_comments(changed, scorer, threshold).withColumn("table_name", table_name())
    gone = F.col("change") == "deleted"
    for column in ("score", "sentiment", "table_name"):
        moderated = moderated.withColumn(column, F.when(~gone, F.col(column)))
    target = f"{folder}/changes/version={version}"
    moderated.select(*COLUMNS, "change", "old_sentiment").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(
        "comment_id", "video_id", "change", "old_sentiment", F.col("sentiment").alias("new_sentiment"))


def compact(spark: SparkSession, folder: str) -> None:
    """Write the comments as they stand as a new whole copy, so that readers need not apply changes."""
    changes = _versions(spark, f"{folder}/changes")
    if changes and changes[-1] > _versions(spark, f"{folder}/whole")[-1]:
        read_comments(spark, folder).write.mode("overwrite").parquet(f"{folder}/whole/version={changes[-1]}")
