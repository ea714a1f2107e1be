
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import models
from paths import data
from modwarden import jobs, schemas
from modwarden.operators import crawl, threads
from modwarden.plans import harvest, upsert
from modwarden.sources.tables import read_table


def _latest_fetch(pages):
    last = pages.groupby(["video_id", "fetch_id"]).fetched_at.max().reset_index()
    last = last.sort_values(["video_id", "fetched_at", "fetch_id"])
    return last.groupby("video_id").tail(1).set_index("video_id").fetch_id.to_dict()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harvest_matches_brute_force(spark, folder):
    pages_df = read_table(spark, data(folder), "thread_pages")
    pages = pages_df.select("page_id", "fetch_id", "video_id", "page_token", "nextPageToken", "fetched_at").toPandas()
    chains = {}
    for f, df in pages.groupby("fetch_id"):
        chains[f] = models.follow_chain(list(zip(df.page_id, df.page_token, df.nextPageToken)))[0]
    latest = _latest_fetch(pages)
    flat = threads.flatten_comment_threads(pages_df).toPandas()
    per_page = flat.groupby("page_id").size().to_dict()
    top = jobs.take_top_videos(spark, data(folder)).toPandas()
    expected = 0
    for _, t in top.iterrows():
        if t.video_id is None or t.video_id not in latest:
            continue
        for step, pid, _ in chains[latest[t.video_id]]:
            expected += per_page.get(pid, 0)
    got = harvest.harvest_comments(read_table(spark, data(folder), "search_responses"), pages_df)
    assert got.count() == expected
    keys = got.groupBy(*harvest.HARVEST_KEYS).count().where("count > 1").count()
    assert keys == 0


def test_upsert_is_idempotent_and_keeps_latest(spark, scratch):
    pages = read_table(spark, data("sf0.01"), "thread_pages")
    table = f"{scratch}/comments"
    older = pages.where(F.col("page_id") % 2 == 0)
    upsert.merge_pages(spark, older, table)
    upsert.merge_pages(spark, pages, table)
    once = sorted(upsert.read_comments(spark, table).collect(), key=repr)
    upsert.merge_pages(spark, pages, table)
    assert sorted(upsert.read_comments(spark, table).collect(), key=repr) == once
    single = f"{scratch}/single"
    upsert.merge_pages(spark, pages, single)
    assert sorted(upsert.read_comments(spark, single).collect(), key=repr) == once
    # brute force: latest (fetched_at, page_id) version and page rows per comment id
    v = upsert.comment_versions(pages).toPandas()
    counts = v.groupby("comment_id").page_id.nunique().to_dict()
    best = v.sort_values(["fetched_at", "page_id"]).groupby("comment_id").tail(1).set_index("comment_id")
    rows = {r.comment_id: r for r in once}
    assert set(rows) == set(counts)
    for cid, r in rows.items():
        assert r.versions == counts[cid]
        assert pd.Timestamp(r.fetched_at) == pd.Timestamp(best.loc[cid].fetched_at)
        assert r.text == best.loc[cid].text


def test_thread_summary_and_backfill(spark):
    folder = data("sf0.01")
    backfill = jobs.moderate_harvested_threads(spark, folder)
    reached = crawl.fetch_comment_pages(read_table(spark, folder, "thread_pages"))
    flat = threads.flatten_comment_threads(read_table(spark, folder, "thread_pages"))
    assert backfill.count() == reached.join(flat, "page_id").count()
    assert backfill.where("text IS NULL AND sentiment <> 'NA'").count() == 0
    share = jobs.hate_share_top_vs_replies(spark, folder).collect()
    assert sum(r.comments for r in share) == backfill.count()
    summary = jobs.thread_flag_summary(spark, folder)
    assert summary.where("hate > comments").count() == 0
    assert summary.where("top_hate AND hate = 0").count() == 0


def test_published_harvest_messages_decode(spark):
    from modwarden.operators import messages

    folder = data("sf0.01")
    rows = harvest.harvest_comments(read_table(spark, folder, "search_responses"),
                                    read_table(spark, folder, "thread_pages"))
    encoded = harvest.comment_messages(rows, harvest.HARVEST_KEYS)
    as_topic = encoded.select(F.monotonically_increasing_id().alias("message_id"),
                              F.lit(None).cast("timestamp").alias("publish_time"),
                              F.col("value").cast("binary").alias("data"))
    decoded = messages.decode_comments(as_topic, dedupe=False)
    with_text = rows.where("text IS NOT NULL").count()
    assert decoded.where("error IS NULL").count() == with_text
    assert decoded.where("error IS NOT NULL AND error <> 'no_text'").count() == 0


def test_command_line_harvest(spark, scratch):
    from modwarden import cli
    from modwarden.sources import topics

    folder = data("sf0.001")
    cli.main(["harvest", "--data", folder, "--topic", f"{scratch}/topic"])
    published = topics.read_messages(spark, f"{scratch}/topic").count()
    expected = harvest.harvest_comments(read_table(spark, folder, "search_responses"),
                                        read_table(spark, folder, "thread_pages")).count()
    assert published == expected


def test_merge_of_known_pages_writes_nothing_and_errors_are_raised(spark, scratch):
    pages = read_table(spark, data("sf0.001"), "thread_pages")
    table = f"{scratch}/comments"
    assert upsert.merge_pages(spark, pages, table) == 0
    assert upsert.merge_pages(spark, pages, table) == 0
    assert [name for name in os.listdir(f"{table}/snapshots") if name.startswith("v=")] == ["v=0"]
    for name in os.listdir(f"{table}/ledger/v=0"):
        if name.endswith(".parquet"):
            with open(f"{table}/ledger/v=0/{name}", "wb") as broken:  # deliberately corrupted for the test
                broken.write(b"not parquet")
    with pytest.raises(Exception):
        upsert.merge_pages(spark, pages, table)


def test_page_chains_read_no_comment_text(spark):
    index = read_table(spark, data("sf0.001"), "thread_pages", schema=schemas.THREAD_PAGES_INDEX)
    plan = crawl.crawl_pages(index)._jdf.queryExecution().executedPlan().toString()
    assert "textDisplay" not in plan and "nextPageToken" in plan


def test_harvested_fields_come_from_the_stored_threads(spark):
    """Each harvested comment, field by field, as plain loops over the stored pages find it."""
    stored = {r.page_id: r for r in read_table(spark, data("sf0.001"), "thread_pages").collect()}
    found = {}
    for page_id, page in stored.items():
        for thread_pos, thread in enumerate(page["items"] or []):
            replies = thread.replies.comments if thread.replies and thread.replies.comments else []
            kept = replies if (thread.snippet.totalReplyCount or 0) > 0 else []
            for reply_pos, c in enumerate([thread.snippet.topLevelComment, *kept]):
                found[page_id, thread_pos, reply_pos] = (
                    c.snippet.publishedAt, c.snippet.textDisplay, c.snippet.authorDisplayName, page.video_id)
    steps = {(r.video_id, r.step, r.fetch_id): r.page_id for r in jobs.fetch_comment_pages(spark, data("sf0.001")).collect()}
    latest = {r.video_id: r.fetch_id for r in crawl.latest_crawls(read_table(spark, data("sf0.001"), "thread_pages")).collect()}
    rows = jobs.harvest_comments(spark, data("sf0.001")).collect()
    assert rows
    for r in rows:
        page = steps[r.video_id, r.step, latest[r.video_id]]
        assert found[page, r.thread_pos, r.reply_pos] == (r.timestamp, r.text, r.user_name, r.video_id)


def test_targeted_accounts_count_hate_replies_from_others(spark):
    # made-up threads: crawl, page, thread, place in the thread, video, account, label
    rows = [
        ("f", 0, 0, 0, "v", "ann", "hate"), ("f", 0, 0, 1, "v", "bob", "hate"), ("f", 0, 0, 2, "v", None, "hate"),
        ("f", 0, 0, 3, "v", "ann", "hate"), ("f", 0, 0, 4, "v", "cy", "normal"), ("f", 0, 1, 0, "v", "ann", "NA"),
        ("g", 0, 0, 0, "w", "ann", "normal"), ("g", 0, 0, 1, "w", "bob", "hate"),
        ("g", 1, 0, 0, "w", None, "normal"), ("g", 1, 0, 1, "w", "bob", "hate"),
        ("g", 1, 1, 0, "w", "bob", "hate"), ("g", 1, 1, 1, "w", "ann", "normal"),
    ]
    moderated = spark.createDataFrame(rows, "fetch_id string, step int, thread_pos int, reply_pos int, "
                                            "video_id string, user_id string, sentiment string")
    assert [tuple(r) for r in harvest.targeted_accounts(moderated).collect()] == [("ann", 3, 4, 3, 1, 2)]


def test_targeted_accounts_of_stored_pages(spark):
    found = jobs.targeted_accounts(spark, data("sf0.001"))
    assert found.columns == ["user_id", "threads", "replies", "hate", "attackers", "videos"]
    assert all(r.hate <= r.replies and r.attackers <= r.hate and r.videos <= r.threads for r in found.collect())
