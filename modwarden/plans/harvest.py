"""The producer side: stored searches and crawls -> comments, and crawl analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modwarden.functions.timestamps import parse_comment_time
from modwarden.operators import crawl, threads
from modwarden.operators.messages import encode_comments
from modwarden.operators.routing import HATE_THRESHOLD, label_sentiment
from modwarden.operators.search import take_top_videos
from modwarden.plans.moderation import Scorer, clean_comments
from modwarden.schemas import ALERT_MESSAGE, COMMENT_FIELDS, THREAD_PAGES_COMMENTS
from modwarden.sources.topics import append_messages, read_messages

# A crawl's chosen videos and pages meet in so many places, since both may be many.
FETCH_SALTS = 16

HARVEST_KEYS = ["search_id", "video_rank", "step", "thread_pos", "reply_pos"]


def harvest_comments(responses: DataFrame, pages: DataFrame, n: int = 10,
                     index: DataFrame | None = None) -> DataFrame:
    """Comments of the top ``n`` videos of every search, from each video's latest crawl.

    The chosen videos are joined to their latest crawl, the pages that
    crawl reaches and the flattened threads of those pages.  The last join
    is on page_id, whose comment side is bounded by the page size (at
    most 100 threads and their embedded replies), so a video chosen by
    many searches spreads its output over all of its pages instead of one
    key.  The join on fetch_id is salted, because a crawl of many pages may
    be chosen by many searches.  ``index`` is the same pages read without
    their comments; page chains are followed on it.
    """
    index = pages if index is None else index
    chosen = take_top_videos(responses, n).where(F.col("video_id").isNotNull()).select(
        "search_id", "video_rank", "video_id"
    )
    crawls = chosen.join(crawl.latest_crawls(index), "video_id").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(FETCH_SALTS - 1))))
    reached = crawl.fetch_comment_pages(index).select(
        "fetch_id", "step", "page_id", F.pmod("step", F.lit(FETCH_SALTS)).alias("salt"))
    chosen_pages = crawls.join(reached, ["fetch_id", "salt"]).select("search_id", "video_rank", "step", "page_id")
    comments = threads.flatten_comment_threads(pages)
    return chosen_pages.join(comments, "page_id").select(
        *HARVEST_KEYS, "timestamp", "text", "user_name", "user_id", "user_profile", "video_id"
    )


#: Requests to the comment service that run at the same time; each task works through its own videos.
REQUESTS_AT_ONCE = 64


def harvest_from_service(responses: DataFrame, client_factory, folder: str, topic: str, n: int = 10,
                         requests_at_once: int = REQUESTS_AT_ONCE, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Crawl the top ``n`` videos of every search from the live service and publish their comments to ``topic``.

    Returns ``video_id, pages, comments, outcome``: how each crawl went (see
    :func:`modwarden.operators.crawl.fetch_pages_from_service`).  The answers are stored under
    ``folder`` first, so that counting and publishing never ask the service again and a lost
    executor publishes nothing twice.
    """
    spark = responses.sparkSession
    videos = take_top_videos(responses, n).select("video_id")
    crawl.fetch_pages_from_service(videos, client_factory, requests_at_once).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")

    items = F.from_json("page", T.StructType([THREAD_PAGES_COMMENTS["items"]]))["items"]
    pages = answers.where("page IS NOT NULL").select(F.col("page_no").alias("page_id"), "video_id", items.alias("items"))
    comments = threads.flatten_comment_threads(pages)
    append_messages(comment_messages(comments, []), topic, fmt, options)

    ended = answers.where("outcome IS NOT NULL").select("video_id", F.col("page_no").cast("long").alias("pages"), "outcome")
    counts = comments.groupBy("video_id").agg(F.count("*").alias("comments"))
    return ended.join(counts, "video_id", "left").select(
        "video_id", "pages", F.coalesce("comments", F.lit(0)).cast("long").alias("comments"), "outcome")


def lost_comments(expected: DataFrame, topic: DataFrame) -> DataFrame:
    """Comments that fewer messages of ``topic`` hold than there should be.

    Messages carry no ids, so comments are told apart by their six fields, null equal to null.
    Returns the fields, ``expected``, ``found`` and ``lost``.  ``topic`` has one JSON message per
    row in ``value``; messages that are no comment are ignored.
    """
    fields = T.StructType([*(f for f in ALERT_MESSAGE if f.name in COMMENT_FIELDS), T.StructField("unreadable", T.StringType())])
    message = F.from_json(F.col("value").cast("string"), fields, {"columnNameOfCorruptRecord": "unreadable"})
    sent = topic.select(message.alias("m")).where("m IS NOT NULL AND m.unreadable IS NULL").select("m.*")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = expected.select(*COMMENT_FIELDS, one.alias("expected"), none.alias("found")).unionByName(
        sent.select(*COMMENT_FIELDS, none.alias("expected"), one.alias("found")))
    # grouping treats nulls as equal and combines the copies of a comment within each task
    counted = both.groupBy(*COMMENT_FIELDS).agg(F.sum("expected").alias("expected"), F.sum("found").alias("found"))
    return counted.withColumn("lost", F.col("expected") - F.col("found")).where("lost > 0")


def republish_lost_comments(expected: DataFrame, topic: str, folder: str, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Append every comment to ``topic`` as often as :func:`lost_comments` misses it; returns what was lost.

    The losses are stored under ``folder`` before anything is sent, since sending changes the
    topic they are read from.
    """
    spark = expected.sparkSession
    lost_comments(expected, read_messages(spark, topic, fmt, options)).write.parquet(f"{folder}/lost")
    lost = spark.read.parquet(f"{folder}/lost")
    each = lost.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "lost")))
    append_messages(comment_messages(each, []), topic, fmt, options)
    return lost


def comment_messages(comments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., value``: one JSON message per comment for the input topic."""
    return encode_comments(comments, keys)


def reached_comments(pages: DataFrame, with_ids: bool = False, index: DataFrame | None = None,
                     only: DataFrame | None = None) -> DataFrame:
    """Flattened comments of the pages every crawl reaches, with fetch_id and step.

    ``only`` names the crawls (fetch_id) that are wanted; their pages are chosen before any
    comment is read.
    """
    reached = crawl.fetch_comment_pages(pages if index is None else index).select("fetch_id", "step", "page_id")
    if only is not None:
        reached = reached.join(only, "fetch_id", "left_semi")
    return reached.join(threads.flatten_comment_threads(pages, with_ids=with_ids), "page_id")


def moderate_comments(comments: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD) -> DataFrame:
    """Clean, score and label comment rows that did not come through the topic.

    A null text keeps its row with a null score and the label 'NA'.
    """
    scored = scorer(clean_comments(comments))
    return label_sentiment(scored, threshold)


def moderate_harvested_threads(pages: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD,
                               index: DataFrame | None = None) -> DataFrame:
    """Backfill: every comment of every reached page, moderated, with its parsed time."""
    rows = moderate_comments(reached_comments(pages, index=index), scorer, threshold)
    return rows.select(
        "fetch_id", "step", "thread_pos", "reply_pos", "video_id", "user_id",
        parse_comment_time("timestamp").alias("timestamp"), "text", "score", "sentiment",
    )


def hate_share_top_vs_replies(moderated: DataFrame) -> DataFrame:
    """Per (video, level): comments, hate rows and hate share, level 'top' or 'reply'."""
    level = F.when(F.col("reply_pos") == 0, "top").otherwise("reply")
    agg = moderated.groupBy("video_id", level.alias("level")).agg(
        F.count("*").alias("comments"),
        F.count_if(F.col("sentiment") == "hate").cast("bigint").alias("hate"),
    )
    return agg.withColumn("hate_share", F.col("hate").cast("double") / F.col("comments"))


def thread_flag_summary(pages: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD,
                        index: DataFrame | None = None) -> DataFrame:
    """Per thread of each video's latest crawl: comments, hate rows, and whether the opener is hate."""
    latest = crawl.latest_crawls(pages if index is None else index).select("fetch_id")
    rows = reached_comments(pages, with_ids=True, index=index, only=latest)
    moderated = moderate_comments(rows, scorer, threshold)
    hate = F.col("sentiment") == "hate"
    return moderated.groupBy("video_id", "thread_id").agg(
        F.count("*").alias("comments"),
        F.count_if(hate).cast("bigint").alias("hate"),
        F.coalesce(F.bool_or((F.col("reply_pos") == 0) & hate), F.lit(False)).alias("top_hate"),
    )


def latest_moderated_comments(pages: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD,
                              index: DataFrame | None = None) -> DataFrame:
    """Every comment that the latest crawl of its video reached, scored and labelled."""
    latest = crawl.latest_crawls(pages if index is None else index).select("fetch_id")
    return moderate_comments(reached_comments(pages, index=index, only=latest), scorer, threshold)


def targeted_accounts(moderated: DataFrame) -> DataFrame:
    """Accounts whose comments drew hate replies from others: how many, from how many accounts, on how many videos.

    The target of a thread is the account that opened it; replies without an account count as
    replies from others.  A thread comes from one stored page, so the window over it stays small.
    """
    thread = Window.partitionBy("fetch_id", "step", "thread_pos")
    opener = F.max(F.when(F.col("reply_pos") == 0, F.col("user_id"))).over(thread)
    reply = (F.col("reply_pos") > 0) & ~F.col("author").eqNullSafe(F.col("target"))
    attack = F.col("reply") & F.col("sentiment").eqNullSafe("hate")
    return (
        moderated.select("video_id", F.col("user_id").alias("author"), "sentiment", "reply_pos", opener.alias("target"))
        .where("target IS NOT NULL").withColumn("reply", reply).withColumn("attack", attack)
        .groupBy(F.col("target").alias("user_id")).agg(
            F.count_if(F.col("reply_pos") == 0).alias("threads"),
            F.count_if("reply").alias("replies"),
            F.count_if("attack").alias("hate"),
            F.count_distinct(F.when(F.col("attack"), F.col("author"))).alias("attackers"),
            F.count_distinct(F.when(F.col("attack"), F.col("video_id"))).alias("videos"))
        .where("hate > 0")
    )


def crawl_chain_status(pages: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Per crawl: stored and reached pages, threads, claimed versus embedded replies, and why it ends."""
    index = pages if index is None else index
    nodes = crawl.crawl_pages(index)
    reached = crawl.reached_pages(index)
    ends = crawl.chain_ends(index, reached)
    stored = index.groupBy("fetch_id").agg(
        F.countDistinct("page_token").alias("stored_pages"), F.min("video_id").alias("video_id")
    )
    on_path = reached.join(nodes, ["fetch_id", "page_token"]).select("fetch_id", "page_id", "threads")
    claimed = (
        threads.threads(pages.join(on_path.select("page_id"), "page_id", "left_semi"))
        .groupBy("page_id")
        .agg(F.sum(F.coalesce(F.col("thread.snippet.totalReplyCount"), F.lit(0))).alias("claimed"))
    )
    kept = (
        threads.extract_replies(pages.join(on_path.select("page_id"), "page_id", "left_semi"))
        .groupBy("page_id").agg(F.count("*").alias("kept"))
    )
    per_crawl = (
        on_path.join(claimed, "page_id", "left").join(kept, "page_id", "left")
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("pages"),
            F.sum("threads").cast("bigint").alias("threads"),
            F.sum(F.coalesce("claimed", F.lit(0))).cast("bigint").alias("claimed_replies"),
            F.sum(F.coalesce("kept", F.lit(0))).cast("bigint").alias("kept_replies"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return (
        stored.join(ends, "fetch_id").join(per_crawl, "fetch_id", "left")
        .select(
            "fetch_id", "video_id", F.col("stored_pages").cast("bigint").alias("stored_pages"),
            F.coalesce("pages", zero).alias("pages"), F.coalesce("threads", zero).alias("threads"),
            F.coalesce("claimed_replies", zero).alias("claimed_replies"),
            F.coalesce("kept_replies", zero).alias("kept_replies"), "ended",
        )
    )
