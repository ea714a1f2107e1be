"""Stored search responses -> search hits, kinds and top videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modwarden.functions.text import normalize_keyword

VIDEO, PLAYLIST, CHANNEL = "youtube#video", "youtube#playlist", "youtube#channel"
KINDS = [VIDEO, PLAYLIST, CHANNEL]
TOP_VIDEOS = 10


def read_search_results(responses: DataFrame) -> DataFrame:
    """One row per hit, in response order (``rank`` is 0-based); nothing filtered or changed.

    Requests whose ``items`` is null or empty give no rows.
    """
    hits = responses.select(
        "search_id", "keyword", "fetched_at", F.posexplode("items").alias("rank", "item")
    )
    return hits.select(
        "search_id", "keyword", "fetched_at",
        F.col("rank").cast("int").alias("rank"),
        F.col("item.id.kind").alias("kind"),
        F.col("item.id.videoId").alias("video_id"),
        F.col("item.id.playlistId").alias("playlist_id"),
        F.col("item.id.channelId").alias("channel_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.snippet.thumbnails.default.url").alias("thumbnail_url"),
    )


def split_search_results(hits: DataFrame) -> DataFrame:
    """Videos, playlists and channels, each with the id field of its kind; other kinds dropped.

    The kind must match exactly (case-sensitive); ``rank`` stays the
    position among all items of the request.
    """
    kind = F.col("kind")
    return hits.where(kind.isin(*KINDS)).select(
        "search_id", "keyword", "fetched_at", "rank", "kind",
        F.when(kind == VIDEO, F.col("video_id"))
        .when(kind == PLAYLIST, F.col("playlist_id"))
        .otherwise(F.col("channel_id")).alias("id"),
        "title", "description", F.col("thumbnail_url").alias("url"),
    )


def count_search_kinds(responses: DataFrame) -> DataFrame:
    """Per request: videos, playlists, channels -- zeros included, also for empty requests.

    Counted inside each request's own array, so no shuffle is needed.
    """
    def n(kind: str):
        return F.coalesce(F.size(F.filter("items", lambda it: it["id"]["kind"] == kind)), F.lit(0)).cast("bigint")

    return responses.select(
        "search_id", "keyword",
        F.when(F.col("items").isNull(), F.lit(0).cast("bigint")).otherwise(n(VIDEO)).alias("videos"),
        F.when(F.col("items").isNull(), F.lit(0).cast("bigint")).otherwise(n(PLAYLIST)).alias("playlists"),
        F.when(F.col("items").isNull(), F.lit(0).cast("bigint")).otherwise(n(CHANNEL)).alias("channels"),
    )


def take_top_videos(responses: DataFrame, n: int = TOP_VIDEOS) -> DataFrame:
    """The first ``n`` video hits of each request, in response order.

    Works inside each request's item array (filter, then slice), so the
    top-n needs neither a shuffle nor a window sort.  ``video_rank`` is the
    position among the request's video hits, ``rank`` among all items.
    """
    indexed = F.transform("items", lambda it, i: F.struct(i.alias("rank"), it.alias("item")))
    videos = F.filter(indexed, lambda e: e["item"]["id"]["kind"] == VIDEO)
    top = F.slice(videos, 1, n)
    picked = responses.select("search_id", "keyword", "fetched_at", F.posexplode(top).alias("video_rank", "hit"))
    return picked.select(
        "search_id", "keyword", "fetched_at",
        F.col("video_rank").cast("int").alias("video_rank"),
        F.col("hit.rank").cast("int").alias("rank"),
        F.col("hit.item.id.videoId").alias("video_id"),
        F.col("hit.item.snippet.title").alias("title"),
    )


def take_top_videos_by_window(hits: DataFrame, n: int = TOP_VIDEOS) -> DataFrame:
    """Same rows as :func:`take_top_videos`, from already flattened hits (one shuffle by request)."""
    w = Window.partitionBy("search_id").orderBy("rank")
    videos = split_search_results(hits).where(F.col("kind") == VIDEO)
    ranked = videos.withColumn("video_rank", (F.row_number().over(w) - 1).cast("int"))
    return ranked.where(F.col("video_rank") < n).select(
        "search_id", "keyword", "fetched_at", "video_rank", "rank", F.col("id").alias("video_id"), "title"
    )


def search_kinds_by_keyword(responses: DataFrame) -> DataFrame:
    """Per normalised keyword: searches, hits of each kind and distinct videos."""
    per_request = count_search_kinds(responses).withColumn("keyword", normalize_keyword("keyword"))
    totals = per_request.groupBy("keyword").agg(
        F.count("*").alias("searches"),
        F.sum("videos").alias("videos"),
        F.sum("playlists").alias("playlists"),
        F.sum("channels").alias("channels"),
    )
    video_ids = (
        read_search_results(responses)
        .where((F.col("kind") == VIDEO) & F.col("video_id").isNotNull())
        .select(normalize_keyword("keyword").alias("keyword"), "video_id")
        .groupBy("keyword")
        .agg(F.countDistinct("video_id").alias("distinct_videos"))
    )
    return (
        totals.join(video_ids, "keyword", "left")
        .select("keyword", "searches", "videos", "playlists", "channels",
                F.coalesce("distinct_videos", F.lit(0)).cast("bigint").alias("distinct_videos"))
    )


def search_video_rankings(responses: DataFrame) -> DataFrame:
    """Per video found by searches: requests, hits, best rank, keywords and first sighting."""
    videos = (
        split_search_results(read_search_results(responses))
        .where((F.col("kind") == VIDEO) & F.col("id").isNotNull())
        .select(F.col("id").alias("video_id"), "search_id", "rank", "fetched_at",
                normalize_keyword("keyword").alias("keyword"))
    )
    return videos.groupBy("video_id").agg(
        F.countDistinct("search_id").alias("searches"),
        F.count("*").alias("hits"),
        F.min("rank").cast("int").alias("best_rank"),
        F.countDistinct("keyword").alias("keywords"),
        F.min("fetched_at").alias("first_seen"),
    )


# Expected-result SQL (DuckDB dialect, tables as views by name) for the search jobs.
_WS_CLASS = "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_NORMALIZED_KEYWORD_SQL = f"lower(trim(regexp_replace(keyword, '{_WS_CLASS}+', ' ', 'g')))"

SEARCH_HITS_SQL = """
SELECT search_id, keyword, fetched_at, CAST(i - 1 AS INTEGER) AS rank,
       items[i].id.kind AS kind, items[i].id.videoId AS video_id,
       items[i].id.playlistId AS playlist_id, items[i].id.channelId AS channel_id,
       items[i].snippet.title AS title, items[i].snippet.description AS description,
       items[i].snippet.thumbnails."default".url AS thumbnail_url
FROM (SELECT *, generate_subscripts(items, 1) AS i FROM search_responses)
"""

READ_SEARCH_RESULTS_SQL = f"""
SELECT search_id, keyword, rank, kind, video_id, playlist_id, channel_id, title, description, thumbnail_url
FROM ({SEARCH_HITS_SQL})
"""

SPLIT_SEARCH_RESULTS_SQL = f"""
SELECT search_id, keyword, rank, kind,
       CASE kind WHEN 'youtube#video' THEN video_id WHEN 'youtube#playlist' THEN playlist_id
                 ELSE channel_id END AS id,
       title, description, thumbnail_url AS url
FROM ({SEARCH_HITS_SQL})
WHERE kind IN ('youtube#video', 'youtube#playlist', 'youtube#channel')
"""

COUNT_SEARCH_KINDS_SQL = f"""
SELECT s.search_id, s.keyword,
       CAST(coalesce(count_if(h.kind = 'youtube#video'), 0) AS BIGINT) AS videos,
       CAST(coalesce(count_if(h.kind = 'youtube#playlist'), 0) AS BIGINT) AS playlists,
       CAST(coalesce(count_if(h.kind = 'youtube#channel'), 0) AS BIGINT) AS channels
FROM search_responses s LEFT JOIN ({SEARCH_HITS_SQL}) h ON h.search_id = s.search_id
GROUP BY s.search_id, s.keyword
"""

_TOP_VIDEOS_SQL = f"""
SELECT * FROM (
  SELECT search_id, keyword, fetched_at, rank, video_id, title,
         CAST(row_number() OVER (PARTITION BY search_id ORDER BY rank) - 1 AS INTEGER) AS video_rank
  FROM ({SEARCH_HITS_SQL}) WHERE kind = 'youtube#video')
WHERE video_rank < 10
"""

TAKE_TOP_VIDEOS_SQL = f"""
SELECT search_id, keyword, video_rank, rank, video_id, title FROM ({_TOP_VIDEOS_SQL})
"""

SEARCH_KINDS_BY_KEYWORD_SQL = f"""
WITH per_request AS ({COUNT_SEARCH_KINDS_SQL}),
     kw AS (SELECT {_NORMALIZED_KEYWORD_SQL} AS keyword, videos, playlists, channels FROM per_request),
     dv AS (SELECT {_NORMALIZED_KEYWORD_SQL} AS keyword, count(DISTINCT video_id) AS distinct_videos
            FROM ({SEARCH_HITS_SQL}) WHERE kind = 'youtube#video' AND video_id IS NOT NULL GROUP BY 1)
SELECT kw.keyword, count(*) AS searches, CAST(sum(videos) AS BIGINT) AS videos,
       CAST(sum(playlists) AS BIGINT) AS playlists, CAST(sum(channels) AS BIGINT) AS channels,
       CAST(coalesce(max(dv.distinct_videos), 0) AS BIGINT) AS distinct_videos
FROM kw LEFT JOIN dv ON dv.keyword = kw.keyword
GROUP BY kw.keyword
"""

SEARCH_VIDEO_RANKINGS_SQL = f"""
SELECT video_id, count(DISTINCT search_id) AS searches, count(*) AS hits,
       CAST(min(rank) AS INTEGER) AS best_rank,
       count(DISTINCT {_NORMALIZED_KEYWORD_SQL}) AS keywords, min(fetched_at) AS first_seen
FROM ({SEARCH_HITS_SQL})
WHERE kind = 'youtube#video' AND video_id IS NOT NULL
GROUP BY video_id
"""

VIDEOS_TO_CRAWL_SQL = f"""
SELECT t.video_id, count(DISTINCT t.search_id) AS searches, min(t.fetched_at) AS first_chosen
FROM ({_TOP_VIDEOS_SQL}) t
WHERE t.video_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM thread_pages p WHERE p.video_id = t.video_id)
GROUP BY t.video_id
"""
