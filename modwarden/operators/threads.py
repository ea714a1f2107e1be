"""Stored comment-thread pages -> six-field comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modwarden.schemas import COMMENT_RESOURCE

_REPLIES_TYPE = T.ArrayType(COMMENT_RESOURCE)


def _comment_fields(resource: Column, video_id: Column) -> list[Column]:
    snip = resource["snippet"]
    return [
        snip["publishedAt"].alias("timestamp"),
        snip["textDisplay"].alias("text"),
        snip["authorDisplayName"].alias("user_name"),
        snip["authorChannelId"]["value"].alias("user_id"),
        snip["authorChannelUrl"].alias("user_profile"),
        video_id.alias("video_id"),
    ]


def _replies_type(pages: DataFrame) -> T.DataType:
    """The type of ``replies.comments`` in ``pages`` (it follows the schema the pages were read with)."""
    item = pages.schema["items"].dataType.elementType
    return item["replies"].dataType["comments"].dataType


def _kept_replies(thread: Column, replies_type: T.DataType = _REPLIES_TYPE) -> Column:
    """A thread's embedded replies, when the thread reports any; else an empty array."""
    replies = thread["replies"]["comments"]
    keep = (thread["snippet"]["totalReplyCount"] > 0) & replies.isNotNull()
    return F.when(keep, replies).otherwise(F.array().cast(replies_type))


def threads(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per thread: page_id, the page's video_id, thread_pos and the thread struct."""
    keep = ["page_id", "video_id"] + (extra or [])
    return pages.select(*keep, F.posexplode("items").alias("thread_pos", "thread")).withColumn(
        "thread_pos", F.col("thread_pos").cast("int")
    )


def extract_top_level_comments(pages: DataFrame) -> DataFrame:
    """One comment per thread; video_id comes from the page row, not the item."""
    t = threads(pages)
    return t.select("page_id", "thread_pos",
                    *_comment_fields(F.col("thread.snippet.topLevelComment"), F.col("video_id")))


def extract_replies(pages: DataFrame) -> DataFrame:
    """One comment per embedded reply of threads that report replies (``reply_pos`` from 1)."""
    t = threads(pages)
    r = t.select("page_id", "video_id", "thread_pos",
                 F.posexplode(_kept_replies(F.col("thread"), _replies_type(pages))).alias("reply_pos", "reply"))
    return r.select("page_id", "thread_pos", (F.col("reply_pos") + 1).cast("int").alias("reply_pos"),
                    *_comment_fields(F.col("reply"), F.col("video_id")))


def flatten_comment_threads(pages: DataFrame, extra: list[str] | None = None, with_ids: bool = False) -> DataFrame:
    """Every thread's top-level comment (reply_pos 0) followed by its kept replies.

    One scan: each thread becomes the array [top-level, replies...] and is
    exploded once, so the union needs no second pass over the pages.
    ``extra`` carries more page columns; ``with_ids`` adds thread_id,
    comment_id and like_count.
    """
    t = threads(pages, extra)
    thread = F.col("thread")
    chain = F.concat(F.array(thread["snippet"]["topLevelComment"]), _kept_replies(thread, _replies_type(pages)))
    cols = ["page_id", "video_id", "thread_pos"] + (extra or [])
    if with_ids:
        cols.append(thread["id"].alias("thread_id"))
    e = t.select(*cols, F.posexplode(chain).alias("reply_pos", "c"))
    out = ["page_id", "thread_pos", F.col("reply_pos").cast("int").alias("reply_pos")]
    out += _comment_fields(F.col("c"), F.col("video_id"))
    out += [F.col(x) for x in (extra or [])]
    if with_ids:
        out += [F.col("thread_id"), F.col("c.id").alias("comment_id"),
                F.col("c.snippet.likeCount").alias("like_count")]
    return e.select(*out)



# Expected-result SQL (DuckDB dialect, tables as views by name) for the thread flattening jobs.
_FIELDS_SQL = """{c}.snippet.publishedAt AS timestamp, {c}.snippet.textDisplay AS text,
       {c}.snippet.authorDisplayName AS user_name, {c}.snippet.authorChannelId.value AS user_id,
       {c}.snippet.authorChannelUrl AS user_profile, video_id"""

_THREADS_SQL = """
SELECT page_id, video_id, CAST(i - 1 AS INTEGER) AS thread_pos, items[i] AS t
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM thread_pages)
"""

EXTRACT_TOP_LEVEL_COMMENTS_SQL = f"""
SELECT page_id, thread_pos, {_FIELDS_SQL.format(c="t.snippet.topLevelComment")}
FROM ({_THREADS_SQL})
"""

EXTRACT_REPLIES_SQL = f"""
SELECT page_id, thread_pos, CAST(j AS INTEGER) AS reply_pos, {_FIELDS_SQL.format(c="t.replies.comments[j]")}
FROM (SELECT *, generate_subscripts(t.replies.comments, 1) AS j FROM ({_THREADS_SQL})
      WHERE t.snippet.totalReplyCount > 0 AND t.replies.comments IS NOT NULL)
"""

FLATTEN_COMMENT_THREADS_SQL = f"""
SELECT page_id, thread_pos, 0 AS reply_pos, timestamp, text, user_name, user_id, user_profile, video_id
FROM ({EXTRACT_TOP_LEVEL_COMMENTS_SQL})
UNION ALL
SELECT page_id, thread_pos, reply_pos, timestamp, text, user_name, user_id, user_profile, video_id
FROM ({EXTRACT_REPLIES_SQL})
"""
