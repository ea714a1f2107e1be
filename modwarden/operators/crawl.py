"""Following comment-page chains of stored crawls.

A crawl (``fetch_id``) stores its pages; each page names the token of the
next one.  The chain starts at the page with token '' and ends when the
next token is null or '', names no stored page, or returns to a page
already visited.

Chains are followed for all crawls at once by pointer doubling: round k
joins the reached pages with the "2^k pages ahead" pointers and then
squares the pointers with one self-join.  A chain of L pages needs about
log2(L) rounds of two equi-joins on unique keys, instead of L dependent
lookups, and no crawl is ever gathered into a single task -- a crawl of
millions of pages spreads over the cluster like any other join input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.session import cut_lineage


def crawl_pages(pages: DataFrame) -> DataFrame:
    """One row per stored page of a crawl: rows with equal fetch_id and page_token are
    one page, represented by the row with the smallest page_id.

    Columns: fetch_id, page_token, page_id, next_token, video_id, threads
    (items on the page, 0 when null).
    """
    threads = F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items"))
    best = F.min(F.struct(
        F.col("page_id"), F.col("nextPageToken").alias("next_token"),
        F.col("video_id"), threads.alias("threads"),
    )).alias("p")
    return (
        pages.groupBy("fetch_id", "page_token").agg(best)
        .select("fetch_id", "page_token", "p.page_id", "p.next_token", "p.video_id",
                F.col("p.threads").cast("int").alias("threads"))
    )


def _has_next(c) -> F.Column:
    return c.isNotNull() & (c != "")


def reached_pages(pages: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``fetch_id, page_token, step``: every page each crawl's chain reaches, with its 0-based step.

    Each round is checkpointed, so the plan stays two joins deep however
    long the chains are and a lost executor recomputes one round only.
    """
    nodes = cut_lineage(crawl_pages(pages).select("fetch_id", "page_token", "next_token"))
    a, b = nodes.alias("a"), nodes.alias("b")
    jump = cut_lineage(
        a.where(_has_next(F.col("a.next_token")))
        .join(b, (F.col("a.fetch_id") == F.col("b.fetch_id")) & (F.col("a.next_token") == F.col("b.page_token")))
        .select(F.col("a.fetch_id").alias("fetch_id"), F.col("a.page_token").alias("src"),
                F.col("b.page_token").alias("dst"))
    )
    reached = cut_lineage(
        nodes.where(F.col("page_token") == "").select("fetch_id", "page_token", F.lit(0).alias("step"))
    )
    known = reached.count()
    span = 1
    for _ in range(max_rounds):
        ahead = (
            reached.join(jump, (reached["fetch_id"] == jump["fetch_id"]) & (reached["page_token"] == jump["src"]))
            .select(reached["fetch_id"], jump["dst"].alias("page_token"), (reached["step"] + span).alias("step"))
        )
        merged = cut_lineage(
            reached.unionByName(ahead).groupBy("fetch_id", "page_token").agg(F.min("step").alias("step"))
        )
        now = merged.count()
        reached = merged
        if now == known:
            break
        known = now
        j1, j2 = jump.alias("j1"), jump.alias("j2")
        jump = cut_lineage(
            j1.join(j2, (F.col("j1.fetch_id") == F.col("j2.fetch_id")) & (F.col("j1.dst") == F.col("j2.src")))
            .select(F.col("j1.fetch_id").alias("fetch_id"), F.col("j1.src").alias("src"),
                    F.col("j2.dst").alias("dst"))
        )
        span *= 2
    else:
        raise RuntimeError(f"page chains longer than 2^{max_rounds} pages")
    return reached.select("fetch_id", "page_token", F.col("step").cast("int").alias("step"))


def fetch_comment_pages(pages: DataFrame) -> DataFrame:
    """The pages each crawl reaches, in chain order.

    Columns: fetch_id, video_id, step, page_id, page_token, threads.
    A crawl without a first ('') page gives no rows.
    """
    nodes = crawl_pages(pages)
    return (
        reached_pages(pages)
        .join(nodes, ["fetch_id", "page_token"])
        .select("fetch_id", "video_id", "step", "page_id", "page_token", "threads")
    )


def chain_ends(pages: DataFrame, reached: DataFrame) -> DataFrame:
    """``fetch_id, ended``: why each crawl's chain stops.

    'no_first_page' (no '' page), 'last_page' (no next token),
    'missing_page' (the next token names no stored page) or 'loop' (it
    names a page already visited).
    """
    nodes = crawl_pages(pages)
    last = (
        reached.join(nodes, ["fetch_id", "page_token"])
        .groupBy("fetch_id")
        .agg(F.max(F.struct("step", "next_token")).alias("last"))
        .select("fetch_id", F.col("last.next_token").alias("next_token"))
    )
    stored = nodes.select("fetch_id", F.col("page_token").alias("next_token"), F.lit(True).alias("stored"))
    ends = last.join(stored, ["fetch_id", "next_token"], "left").select(
        "fetch_id",
        F.when(~_has_next(F.col("next_token")), "last_page")
        .when(F.col("stored").isNull(), "missing_page")
        .otherwise("loop").alias("ended"),
    )
    crawls = nodes.select("fetch_id").distinct()
    return crawls.join(ends, "fetch_id", "left").select(
        "fetch_id", F.coalesce("ended", F.lit("no_first_page")).alias("ended")
    )


def latest_crawls(pages: DataFrame) -> DataFrame:
    """``video_id, fetch_id``: each video's latest crawl (greatest last fetch time, then larger fetch_id)."""
    per_crawl = pages.groupBy("video_id", "fetch_id").agg(F.max("fetched_at").alias("last_fetch"))
    return (
        per_crawl.groupBy("video_id")
        .agg(F.max(F.struct("last_fetch", "fetch_id")).alias("k"))
        .select("video_id", F.col("k.fetch_id").alias("fetch_id"))
    )


PAGE_RESPONSE = "video_id string, page_no int, page_token string, page string, outcome string"


def fetch_pages_from_service(videos: DataFrame, client_factory, partitions: int | None = None) -> DataFrame:
    """Page through a live comment service: a row per answered request, then one that says how it ended.

    ``client_factory()`` runs once per task and returns ``fetch(video_id, token) -> (page_json,
    next_token)``.  A video's pages follow the tokens from '' on, one request at a time; videos are
    spread over tasks.  The closing row has no page, and the ``outcome``:

    * ``complete``: the last page named no next one;
    * ``failed``: a request raised an error.  Pages answered before stay, other videos go on;
    * ``loop``: the next token had been sent before.  None is sent twice.

    Pages stream out one at a time, so a long crawl never sits in memory.  Write the result before
    using it twice: every evaluation asks the service again.
    """
    import pandas as pd

    def pages_of(fetch, video: str):
        token, sent, page_no = "", set(), 0
        while token not in sent:
            sent.add(token)
            try:
                page, following = fetch(video, token)
            except Exception:
                yield video, page_no, token, None, "failed"
                return
            yield video, page_no, token, page, None
            page_no += 1
            if not following:
                yield video, page_no, None, None, "complete"
                return
            token = following
        yield video, page_no, None, None, "loop"

    def crawl_partition(batches):
        fetch = client_factory()
        columns = [field.split()[0] for field in PAGE_RESPONSE.split(", ")]
        for batch in batches:
            for video in batch["video_id"]:
                for row in pages_of(fetch, video):
                    yield pd.DataFrame([row], columns=columns)

    ids = videos.select("video_id").where("video_id IS NOT NULL").distinct()
    if partitions:
        ids = ids.repartition(partitions, "video_id")
    return ids.mapInPandas(crawl_partition, PAGE_RESPONSE)
