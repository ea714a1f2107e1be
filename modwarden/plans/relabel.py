"""Stored results brought up to date after the lexicon was edited.

Only messages that an edit touches are scored again.  They are found by scoring the stored texts
with the edits alone: every term that changed, weighted by how much.  A text whose sum is zero
keeps its score.

A folder holds the moderated rows, both result tables and the lexicon they were scored with, each
in versions.  The lexicon is written last: a run that dies before is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.operators.messages import encode_records
from modwarden.operators.routing import HATE_THRESHOLD, sentiment_label, table_name
from modwarden.operators.scoring import LexiconScorer, prepare_lexicon
from modwarden.plans.corrections import apply_decisions
from modwarden.plans.moderation import STAGED_COLUMNS
from modwarden.session import subfolders
from modwarden.sources.topics import append_messages

ROW_COLUMNS = [c for c in STAGED_COLUMNS if c not in ("error", "table_name")]


def lexicon_edits(former: DataFrame, current: DataFrame) -> DataFrame:
    """``term, weight`` of every term whose weight differs between two prepared lexicons, and by how much."""
    weights = former.select("term", (-F.col("weight")).alias("weight")).unionByName(current.select("term", "weight"))
    return weights.groupBy("term").agg(F.sum("weight").cast("int").alias("weight")).where("weight <> 0")


def rescore(moderated: DataFrame, former: DataFrame, current: DataFrame, threshold: float = HATE_THRESHOLD) -> DataFrame:
    """The rows of ``moderated`` whose sum of weights differs, with ``new_score`` and ``new_sentiment``."""
    edited = LexiconScorer(lexicon_edits(former, current))(moderated.select("message_id", "clean_text")).where("s <> 0")
    again = LexiconScorer(current)(edited.select("message_id", "clean_text")).select("message_id", F.col("score").alias("new_score"))
    return moderated.join(again, "message_id").withColumn("new_sentiment", sentiment_label(F.col("new_score"), threshold))


def _newest(spark: SparkSession, folder: str) -> int:
    return max(int(name.removeprefix("version=")) for name in subfolders(spark, f"{folder}/lexicon"))


def _store(rows: DataFrame, lexicon: DataFrame, folder: str, version: int) -> None:
    spark = rows.sparkSession
    rows.select(*ROW_COLUMNS).write.mode("overwrite").parquet(f"{folder}/rows/version={version}")
    stored = spark.read.parquet(f"{folder}/rows/version={version}")
    apply_decisions(stored.withColumn("final_label", F.col("sentiment")).withColumn("table_name", table_name()), f"{folder}/tables")
    lexicon.select("term", "weight").write.mode("overwrite").parquet(f"{folder}/lexicon/version={version}")


def store_results(moderated: DataFrame, lexicon_terms: DataFrame, folder: str) -> None:
    """Begin ``folder`` with moderated rows and the lexicon that scored them."""
    _store(moderated, prepare_lexicon(lexicon_terms), folder, 0)


def apply_lexicon(spark: SparkSession, lexicon_terms: DataFrame, folder: str, alert_topic: str,
                  threshold: float = HATE_THRESHOLD, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Bring the results in ``folder`` up to date with the lexicon and send an alert for each comment that becomes hate.

    Returns ``message_id, old_score, new_score, old_sentiment, new_sentiment`` of every message
    whose sum of weights changed.  With the lexicon of the last run nothing is written or sent.
    Alerts go out before the new version counts, so a run that is done again may repeat them.
    """
    version, current = _newest(spark, folder), prepare_lexicon(lexicon_terms)
    stored = spark.read.parquet(f"{folder}/rows/version={version}")
    former = spark.read.parquet(f"{folder}/lexicon/version={version}")
    if lexicon_edits(former, current).isEmpty():
        return stored.limit(0).selectExpr("message_id", "score AS old_score", "score AS new_score", "sentiment AS old_sentiment", "sentiment AS new_sentiment")
    rescore(stored, former, current, threshold).write.mode("overwrite").parquet(f"{folder}/changes/version={version + 1}")
    changes = spark.read.parquet(f"{folder}/changes/version={version + 1}")
    updated = stored.join(changes.select("message_id", "new_score", "new_sentiment"), "message_id", "left")
    changed = F.col("new_sentiment").isNotNull()
    for column in ("score", "sentiment"):
        updated = updated.withColumn(column, F.when(changed, F.col(f"new_{column}")).otherwise(F.col(column)))
    became_hate = changes.where("sentiment <> 'hate' AND new_sentiment = 'hate'").withColumns(
        {"score": F.col("new_score"), "sentiment": F.col("new_sentiment")})
    append_messages(encode_records(became_hate), alert_topic, fmt, options, key="message_id")
    _store(updated, current, folder, version + 1)
    return changes.select("message_id", F.col("score").alias("old_score"), "new_score", F.col("sentiment").alias("old_sentiment"), "new_sentiment")
