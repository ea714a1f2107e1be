"""Analyses of moderated comments, the quarantine, deliveries and reviews.

Each report is a DataFrame -> DataFrame function over the output of the
moderation job (or the raw tables).  They are grouped aggregations that
Spark pre-aggregates map-side, so a hot key -- one video with a tenth of
all comments, one spam account -- is combined inside every task before
the shuffle and never gathers its raw rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modwarden.functions.scripts import main_script
from modwarden.functions.timestamps import parse_comment_time, utc_day, utc_hour
from modwarden.operators.messages import REJECT_REASONS
from modwarden.operators.routing import HATE_THRESHOLD

# Relative standard deviation of the distinct-count sketch (HyperLogLog++):
# 2% keeps each estimate within 10% at five standard deviations.
COMMENTER_SKETCH_RSD = 0.02
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def flagged_share_by_video(results: DataFrame) -> DataFrame:
    """Per video (null is its own group): hate / normal / NA counts and the hate share."""
    s = F.col("sentiment")
    agg = results.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        _count_if(s == "hate").alias("hate"),
        _count_if(s == "normal").alias("normal"),
        _count_if(s == "NA").alias("na"),
    )
    return agg.withColumn("hate_share", F.col("hate").cast("double") / F.col("comments"))


def flagged_share_by_author_and_video(results: DataFrame) -> DataFrame:
    """Per account and video, its hate share beside the account's and the video's own.

    Tells a hostile account from a hostile thread.  Comments without an account give no row but
    count in their video's share; comments without a video form a group of their own.
    """
    pairs = results.groupBy("user_id", "video_id").agg(
        F.count("*").alias("comments"), _count_if(F.col("sentiment") == "hate").alias("hate"))

    def share(key: str, name: str) -> DataFrame:
        totals = pairs.groupBy(F.col(key).alias(f"{name}_key"))
        return totals.agg((F.sum("hate").cast("double") / F.sum("comments")).alias(name))

    return (
        pairs.where(F.col("user_id").isNotNull())
        .join(share("user_id", "author_share"), F.col("user_id") == F.col("author_share_key"))
        .join(share("video_id", "video_share"), F.col("video_id").eqNullSafe(F.col("video_share_key")))
        .select("user_id", "video_id", "comments", "hate",
                (F.col("hate").cast("double") / F.col("comments")).alias("hate_share"), "author_share", "video_share")
    )


def top_flagged_authors(results: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` accounts with the most hate rows (ties by user_id), ranked from 1."""
    per_user = (
        results.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(_count_if(F.col("sentiment") == "hate").alias("hate"), F.count("*").alias("comments"))
        .where(F.col("hate") > 0)
    )
    # A global top-n: Spark keeps a bounded heap per task and merges n rows per task.
    top = per_user.orderBy(F.col("hate").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("hate").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "hate", "comments")


def user_flag_history(results: DataFrame) -> DataFrame:
    """Per account with hate rows: all rows, hate rows, videos and first/last hate time."""
    hate = F.col("sentiment") == "hate"
    return (
        results.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("comments"),
            _count_if(hate).alias("hate"),
            F.countDistinct(F.when(hate, F.col("video_id"))).alias("videos"),
            F.min(F.when(hate, F.col("timestamp"))).alias("first_hate_at"),
            F.max(F.when(hate, F.col("timestamp"))).alias("last_hate_at"),
        )
        .where(F.col("hate") > 0)
    )


def flag_counts_by_hour(results: DataFrame) -> DataFrame:
    """Rows per (hour of comment time, label); a null time is its own hour."""
    return (
        results.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "sentiment")
        .agg(F.count("*").alias("comments"))
    )


def approx_distinct_commenters_per_video(results: DataFrame, rsd: float = COMMENTER_SKETCH_RSD) -> DataFrame:
    """Per video: exact row count and a HyperLogLog estimate of distinct accounts."""
    return results.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
    )


def score_quantiles_per_video(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per video: scored rows and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        results.where(F.col("score").isNotNull())
        .groupBy("video_id")
        .agg(F.count("*").alias("comments"), q.alias("q"))
        .select("video_id", "comments",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def publish_lag_by_day(decoded: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per publish day: messages with a parseable comment time, approximate median and
    99th percentile lag (publish time minus comment time, seconds), exact max lag.

    Rejected messages carry no comment time, so their lag is null; every
    aggregate here skips nulls and empty days are dropped after the
    aggregation, which keeps the decoding out of any pushed-down filter.
    """
    ts = parse_comment_time("timestamp")
    lag = (F.unix_micros("publish_time") - F.unix_micros(ts)).cast("double") / 1e6
    rows = decoded.select(utc_day(F.col("publish_time")).alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count("lag").alias("messages"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag"),
    ).where(F.col("messages") > 0).select(
        "day", "messages", F.col("q")[0].alias("lag_p50"), F.col("q")[1].alias("lag_p99"), "max_lag"
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with their delivery count."""
    return (
        messages.groupBy("message_id")
        .agg(F.count("*").alias("deliveries"), F.min("publish_time").alias("publish_time"))
        .where(F.col("deliveries") > 1)
    )


def republished_comments(messages: DataFrame) -> DataFrame:
    """Payloads published under two or more message ids.

    Grouped on a 256-bit digest of the payload instead of the payload
    itself, so the shuffle moves 32 bytes per message; the byte-for-byte
    comparison is kept by grouping on the length too.
    """
    ids = messages.select(
        "message_id", "publish_time", F.sha2("data", 256).alias("digest"), F.length("data").alias("len")
    ).distinct()
    return (
        ids.groupBy("digest", "len")
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.count("*").alias("copies"),
            F.min("publish_time").alias("first_publish"),
            F.max("publish_time").alias("last_publish"),
        )
        .where(F.col("copies") >= 2)
        .select("first_message_id", "copies", "first_publish", "last_publish")
    )


def reject_reason_counts(decoded: DataFrame) -> DataFrame:
    """One row per reject reason, zero counts included."""
    reasons = decoded.sparkSession.createDataFrame([(r,) for r in REJECT_REASONS], "reason string")
    counts = (
        decoded.where(F.col("error").isNotNull())
        .groupBy(F.col("error").alias("reason"))
        .agg(F.count("*").alias("messages"), F.min("publish_time").alias("first_publish"),
             F.max("publish_time").alias("last_publish"))
    )
    # Four fixed reasons: a bounded list, so broadcasting it is safe.
    return F.broadcast(reasons).join(counts, "reason", "left").select(
        "reason", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        "first_publish", "last_publish",
    )


def repeated_comment_texts(cleaned: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` non-empty cleaned texts posted most often, with distinct accounts."""
    groups = (
        cleaned.where(F.col("clean_text") != "")
        .groupBy("clean_text")
        # Accepted messages are already one row per message_id, so a plain count is exact;
        # only accounts need a distinct count (spread over the shuffle by user_id).
        .agg(F.count("*").alias("messages"), F.countDistinct("user_id").alias("users"))
    )
    top = groups.orderBy(F.col("messages").desc(), F.col("clean_text").asc()).limit(n)
    w = Window.orderBy(F.col("messages").desc(), F.col("clean_text").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "clean_text", "messages", "users")


# Expected-result SQL (DuckDB dialect, tables as views by name) for the delivery reports.
DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries, min(publish_time) AS publish_time
FROM comment_messages GROUP BY message_id HAVING count(*) > 1
"""

REPUBLISHED_COMMENTS_SQL = """
SELECT min(message_id) AS first_message_id, count(*) AS copies,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM (SELECT DISTINCT message_id, publish_time, data FROM comment_messages)
GROUP BY data HAVING count(*) >= 2
"""


def scorer_coverage_by_script(scored: DataFrame, threshold: float = HATE_THRESHOLD) -> DataFrame:
    """Where moderation is blind: per writing system, comments that cleaning leaves without letters (``emptied``)
    and those of which the lexicon knows no word (``unmatched``), beside all ``comments`` and ``hate``."""
    readable = F.col("clean_text").rlike(r"\p{L}")
    return (
        scored.select(main_script(F.col("text")).alias("script"), readable.alias("readable"), "hits", "score")
        .groupBy("script")
        .agg(F.count("*").alias("comments"),
             _count_if(~F.col("readable")).alias("emptied"),
             _count_if(F.col("readable") & (F.col("hits") == 0)).alias("unmatched"),
             _count_if(F.col("score") <= threshold).alias("hate"))
    )
