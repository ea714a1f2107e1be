"""The moderation job: decode, clean, score, label, route.

The same function serves the bounded run over a stored backlog and each
micro-batch of the streaming job, so both give identical rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.functions.text import clean_text
from modwarden.operators.messages import accepted, decode_comments, encode_records, rejected
from modwarden.operators.routing import (
    FLAGGED_TABLE, HATE_THRESHOLD, NORMAL_TABLE, label_sentiment, project_results, split_routes, table_name,
)
from modwarden.operators.scoring import LexiconScorer, prepare_lexicon
from modwarden.schemas import COMMENT_FIELDS
from modwarden.sources.sinks import append_result_table, write_batch
from modwarden.sources.topics import append_messages

Scorer = Callable[[DataFrame], DataFrame]


def lexicon_scorer(lexicon_terms: DataFrame) -> LexiconScorer:
    return LexiconScorer(prepare_lexicon(lexicon_terms))


def clean_comments(comments: DataFrame, text_col: str = "text", strip_html: bool = False) -> DataFrame:
    """Add ``clean_text``; the original text is kept unchanged."""
    return comments.withColumn("clean_text", clean_text(F.col(text_col), strip_html=strip_html))


def score_comments(
    decoded: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD, keep_rejects: bool = False
) -> DataFrame:
    """Accepted comments, cleaned, scored once and labelled.

    Keeps the decoded columns (timestamp as the original string, extras)
    and adds clean_text, score and sentiment.  With ``keep_rejects`` the
    rejected messages stay in (with null text and score) so that one pass
    can be staged and split afterwards: a filter on the reject reason
    would otherwise be pushed into the scan and decode every payload twice.
    """
    rows = decoded if keep_rejects else accepted(decoded)
    return label_sentiment(scorer(clean_comments(rows)), threshold)


def moderate(
    messages: DataFrame,
    scorer: Scorer,
    threshold: float = HATE_THRESHOLD,
    dedupe: bool = True,
) -> DataFrame:
    """Raw topic messages -> labelled comments (rejects dropped; see decode_comments)."""
    return score_comments(decode_comments(messages, dedupe=dedupe), scorer, threshold)


def routed_results(
    scored: DataFrame,
    flagged_table: str = FLAGGED_TABLE,
    normal_table: str = NORMAL_TABLE,
) -> DataFrame:
    """``message_id, table_name`` and the eight result columns."""
    routed = scored.withColumn("table_name", table_name(flagged_table, normal_table))
    return project_results(routed, keep=["message_id", "table_name"])


@dataclass
class ModerationSinks:
    """Where one moderation run writes.

    ``staging`` keeps every scored row of a batch (with message_id, the
    original time string and extras); the tables, the alert topic and the
    quarantine are all written from it, so each comment is scored exactly
    once even when several sinks read it or an executor is lost.
    """

    flagged_table: str
    normal_table: str
    alert_topic: str
    rejects: str
    staging: str
    flagged_name: str = FLAGGED_TABLE
    normal_name: str = NORMAL_TABLE
    alert_format: str = "text"
    alert_options: dict | None = None

    @classmethod
    def under(cls, root: str) -> "ModerationSinks":
        root = root.rstrip("/")
        return cls(
            flagged_table=f"{root}/{FLAGGED_TABLE}", normal_table=f"{root}/{NORMAL_TABLE}",
            alert_topic=f"{root}/alerts", rejects=f"{root}/rejects", staging=f"{root}/scored",
        )


STAGED_COLUMNS = ["message_id", "publish_time", *COMMENT_FIELDS, "extras", "clean_text", "score", "sentiment",
                  "error", "table_name"]


def stage_batch(
    decoded: DataFrame,
    scorer: Scorer,
    staging: str,
    batch_id: str | int,
    threshold: float = HATE_THRESHOLD,
    flagged_name: str = FLAGGED_TABLE,
    normal_name: str = NORMAL_TABLE,
) -> DataFrame:
    """Clean, score and label one batch in a single pass and write it to ``staging``.

    Returns the staged batch read back, rejects included (``error`` set).
    Everything downstream -- sinks and reports -- filters this copy, so
    Catalyst never re-evaluates the cleaning and scoring expressions inside
    a pushed-down filter, and the filters become Parquet scan predicates.
    """
    scored = score_comments(decoded, scorer, threshold, keep_rejects=True)
    routed = scored.withColumn("table_name", table_name(flagged_name, normal_name))
    write_batch(routed.select(*STAGED_COLUMNS), staging, batch_id)
    return decoded.sparkSession.read.parquet(f"{staging}/batch_id={batch_id}")


def moderate_into_sinks(
    decoded: DataFrame,
    scorer: Scorer,
    sinks: ModerationSinks,
    batch_id: str | int,
    threshold: float = HATE_THRESHOLD,
) -> DataFrame:
    """Moderate one batch of decoded messages and write every sink; returns the staged rows.

    Tables and the quarantine overwrite their own ``batch_id`` partition,
    so a replayed batch replaces itself; the alert topic is appended to
    (at least once).
    """
    everything = stage_batch(decoded, scorer, sinks.staging, batch_id, threshold,
                             sinks.flagged_name, sinks.normal_name)
    write_batch(rejected(everything), sinks.rejects, batch_id)
    staged = accepted(everything).drop("error")
    flagged, rest = split_routes(staged)
    append_result_table(project_results(flagged), sinks.flagged_table, batch_id)
    append_result_table(project_results(rest), sinks.normal_table, batch_id)
    append_messages(encode_records(flagged), sinks.alert_topic, sinks.alert_format, sinks.alert_options, key="message_id")
    return staged


def read_staged(spark, sinks: ModerationSinks) -> DataFrame:
    """Every accepted, scored row of every batch written to ``sinks``."""
    return accepted(spark.read.parquet(sinks.staging)).drop("batch_id", "error")


def with_alerts(staged: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every moderated message beside the text of the alert that was consumed for it, null without one."""
    return staged.join(alerts.select("message_id", F.col("text").alias("alert_text")), "message_id", "left").select(
        "message_id", "publish_time", "table_name", "score", "sentiment", "alert_text")


def moderate_batch(
    messages: DataFrame,
    scorer: Scorer,
    sinks: ModerationSinks,
    batch_id: str = "backlog",
    threshold: float = HATE_THRESHOLD,
) -> DataFrame:
    """Bounded run over a stored backlog: same rows and sinks as the streaming job.

    Returns ``message_id, table_name`` and the eight result columns.  A
    rerun with the same ``batch_id`` rewrites the same partitions, so it
    adds no table rows.
    """
    staged = moderate_into_sinks(decode_comments(messages), scorer, sinks, batch_id, threshold)
    return routed_results(staged.drop("table_name"), sinks.flagged_name, sinks.normal_name)
