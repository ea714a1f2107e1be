"""Explicit schemas of the stored inputs and the results.

Nothing is inferred: stored JSON and Parquet are read with these types,
so a missing field is a null, never a schema change.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMMENT_FIELDS = ["timestamp", "text", "user_name", "user_id", "user_profile", "video_id"]
RESULT_FIELDS = COMMENT_FIELDS + ["score", "sentiment"]

COMMENT_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

# A record of a message queue, as its Spark source gives it and as a stored copy keeps it.
QUEUE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

_THUMBNAIL = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("width", T.LongType()),
    T.StructField("height", T.LongType()),
])

SEARCH_ITEM = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("videoId", T.StringType()),
        T.StructField("playlistId", T.StringType()),
        T.StructField("channelId", T.StringType()),
    ])),
    T.StructField("snippet", T.StructType([
        T.StructField("publishedAt", T.StringType()),
        T.StructField("channelId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("thumbnails", T.StructType([T.StructField("default", _THUMBNAIL)])),
    ])),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(SEARCH_ITEM)),
])

COMMENT_SNIPPET = T.StructType([
    T.StructField("textDisplay", T.StringType()),
    T.StructField("textOriginal", T.StringType()),
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("authorChannelUrl", T.StringType()),
    T.StructField("authorChannelId", T.StructType([T.StructField("value", T.StringType())])),
    T.StructField("likeCount", T.LongType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])

COMMENT_RESOURCE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", COMMENT_SNIPPET),
])

THREAD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("videoId", T.StringType()),
        T.StructField("totalReplyCount", T.LongType()),
        T.StructField("canReply", T.BooleanType()),
        T.StructField("topLevelComment", COMMENT_RESOURCE),
    ])),
    T.StructField("replies", T.StructType([
        T.StructField("comments", T.ArrayType(COMMENT_RESOURCE)),
    ])),
])

THREAD_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("nextPageToken", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(THREAD)),
])

LEXICON_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("lang", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

REVIEW_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

# A moderated comment as carried on the alert topic: the time stays the original string.
ALERT_MESSAGE = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_profile", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
])

# A row of the flagged and normal result tables.
RESULT_ROW = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_profile", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("sentiment", T.StringType()),
])

TABLE_SCHEMAS = {
    "comment_messages": COMMENT_MESSAGES,
    "search_responses": SEARCH_RESPONSES,
    "thread_pages": THREAD_PAGES,
    "lexicon_terms": LEXICON_TERMS,
    "review_labels": REVIEW_LABELS,
}


# Narrower read schemas.  Parquet reads only the nested fields a schema names, and
# nested pruning does not reach through explode or array functions, so jobs that
# flatten arrays read with the schema of the fields they use.

_COMMENT_SNIPPET_USED = T.StructType([
    T.StructField("textDisplay", T.StringType()),
    T.StructField("authorDisplayName", T.StringType()),
    T.StructField("authorChannelUrl", T.StringType()),
    T.StructField("authorChannelId", T.StructType([T.StructField("value", T.StringType())])),
    T.StructField("likeCount", T.LongType()),
    T.StructField("publishedAt", T.StringType()),
])
_COMMENT_USED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", _COMMENT_SNIPPET_USED),
])

# Thread pages as the comment jobs read them: no textOriginal, updatedAt, canReply, videoId.
THREAD_PAGES_COMMENTS = T.StructType([
    *[f for f in THREAD_PAGES.fields if f.name != "items"],
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("snippet", T.StructType([
            T.StructField("totalReplyCount", T.LongType()),
            T.StructField("topLevelComment", _COMMENT_USED),
        ])),
        T.StructField("replies", T.StructType([T.StructField("comments", T.ArrayType(_COMMENT_USED))])),
    ]))),
])

# Thread pages as the chain follower reads them: page metadata and the item count only.
THREAD_PAGES_INDEX = T.StructType([
    *[f for f in THREAD_PAGES.fields if f.name != "items"],
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])

# Search responses as the hit jobs read them: no etags, channel fields or thumbnail sizes.
SEARCH_RESPONSES_HITS = T.StructType([
    *[f for f in SEARCH_RESPONSES.fields if f.name != "items"],
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("id", SEARCH_ITEM["id"].dataType),
        T.StructField("snippet", T.StructType([
            T.StructField("title", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("thumbnails", T.StructType([T.StructField("default", T.StructType([
                T.StructField("url", T.StringType())]))])),
        ])),
    ]))),
])
