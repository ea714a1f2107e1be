import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import models
from paths import data
from modwarden.operators import crawl, threads
from modwarden.plans import harvest
from modwarden.schemas import COMMENT_FIELDS, SEARCH_RESPONSES_HITS, THREAD_PAGES
from modwarden.sources import topics
from modwarden.sources.tables import read_table

T0 = datetime(2026, 3, 2)


def _page(pid, fetch, tok, nxt, n=1, video="v"):
    top = {"id": f"c{pid}", "snippet": {"textDisplay": "x", "authorChannelId": {"value": "u"}}}
    item = {"id": f"t{pid}", "snippet": {"totalReplyCount": 1, "topLevelComment": top},
            "replies": {"comments": [top]}}
    return (pid, fetch, video, 0, tok, nxt, T0, [item] * n if n is not None else None)


# Made-up crawls: a clean chain, a loop, a gap, a retried page, no first page, a long chain.
SYNTHETIC = [
    _page(1, 10, "", "a"), _page(2, 10, "a", "b"), _page(3, 10, "b", None),
    _page(4, 11, "", "a"), _page(5, 11, "a", "b"), _page(6, 11, "b", "a"),
    _page(7, 12, "", "zz"), _page(8, 12, "a", None),
    _page(9, 13, "", "a", n=None), _page(10, 13, "a", ""), _page(11, 13, "a", ""), _page(12, 13, "", "a", n=0),
    _page(13, 14, "a", "b"),
    _page(14, 15, "", "b"), _page(15, 15, "b", "b"),
] + [_page(100 + i, 16, "" if i == 0 else f"p{i}", f"p{i + 1}" if i < 40 else None) for i in range(41)]


def _brute(rows):
    by_crawl = defaultdict(list)
    for r in rows:
        by_crawl[r["fetch_id"]].append((r["page_id"], r["page_token"], r["nextPageToken"]))
    return {f: models.follow_chain(p) for f, p in by_crawl.items()}


def _check(spark, pages):
    expected = _brute([r.asDict() for r in pages.collect()])
    got = defaultdict(list)
    for r in crawl.fetch_comment_pages(pages).collect():
        got[r.fetch_id].append((r.step, r.page_id, r.page_token))
    for f, (path, ended) in expected.items():
        assert sorted(got.get(f, [])) == path, f
    status = {r.fetch_id: r for r in harvest.crawl_chain_status(pages).collect()}
    assert set(status) == set(expected)
    for f, (path, ended) in expected.items():
        assert status[f].ended == ended, f
        assert status[f].pages == len(path)


def test_synthetic_chains(spark):
    pages = spark.createDataFrame(SYNTHETIC, THREAD_PAGES)
    _check(spark, pages)
    steps = {r.fetch_id: r for r in harvest.crawl_chain_status(pages).collect()}
    assert steps[11].ended == "loop" and steps[12].ended == "missing_page"
    assert steps[14].ended == "no_first_page" and steps[14].threads == 0
    assert steps[16].pages == 41 and steps[15].ended == "loop"


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stored_chains(spark, folder):
    _check(spark, read_table(spark, data(folder), "thread_pages"))


def test_flatten_counts_threads_plus_kept_replies(spark):
    pages = read_table(spark, data("sf0.01"), "thread_pages")
    flat = threads.flatten_comment_threads(pages)
    assert flat.count() == threads.extract_top_level_comments(pages).count() + threads.extract_replies(pages).count()
    assert flat.where("reply_pos = 0").count() == threads.extract_top_level_comments(pages).count()


def made_up_service():
    """Made-up service: 'a' has three pages, 'loop' comes back to its second, 'broken' fails at its third."""
    chain = {"": "p1", "p1": "p2", "p2": None}

    def factory():
        asked = set()

        def fetch(video, token):
            if (video, token) in asked or video == "gone" or (video, token) == ("broken", "p2"):
                raise RuntimeError("service error")
            asked.add((video, token))
            comment = {"snippet": {"textDisplay": f"{video} {token}", "authorChannelId": {"value": "u"}}}
            thread = {"id": token, "snippet": {"totalReplyCount": 1, "topLevelComment": comment}, "replies": {"comments": [comment]}}
            following = "p1" if (video, token) == ("loop", "p2") else "" if video == "short" else chain[token]
            return json.dumps({"items": [thread]}), following

        return fetch

    return factory


def test_service_crawl_isolates_failures_and_publishes_each_comment_once(spark, scratch):
    videos = ["a", "loop", "broken", "gone", "short", None, "a"]
    hits = [{"id": {"kind": "youtube#video", "videoId": v}, "snippet": {"title": "t"}} for v in videos]
    searches = [json.dumps({"search_id": i, "keyword": "k", "items": hits}) for i in range(2)]
    responses = spark.createDataFrame([(s,) for s in searches], "s string").select(F.from_json("s", SEARCH_RESPONSES_HITS).alias("r")).select("r.*")
    report = harvest.harvest_from_service(responses, made_up_service(), f"{scratch}/crawl", f"{scratch}/topic", requests_at_once=2)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("a", 3, 6, "complete"), ("broken", 2, 4, "failed"), ("gone", 0, 0, "failed"), ("loop", 3, 6, "loop"), ("short", 1, 2, "complete")]
    sent = [json.loads(r.value) for r in spark.read.text(f"{scratch}/topic").collect()]
    assert len(sent) == 18 and Counter(m["video_id"] for m in sent) == {"a": 6, "broken": 4, "loop": 6, "short": 2}
    assert {m["text"] for m in sent if m["video_id"] == "broken"} == {"broken ", "broken p1"}


def test_lost_comments_are_published_until_none_is_missing(spark, scratch):
    rows = [("t", "twice\r\nlost", "n", None, "p", "v")] * 3 + [("t", "kept", None, "u", None, None), (None,) * 6, (None,) * 6]
    comments = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in COMMENT_FIELDS))
    arrived = spark.createDataFrame([rows[0], rows[3], rows[4], ("other", "x", None, None, None, None)], comments.schema)
    topics.append_messages(harvest.comment_messages(arrived, []), f"{scratch}/topic")
    spark.createDataFrame([("no json",)], "value string").write.mode("append").text(f"{scratch}/topic")
    lost = harvest.republish_lost_comments(comments, f"{scratch}/topic", f"{scratch}/first")
    assert sorted((r.text, r.expected, r.found, r.lost) for r in lost.collect() if r.text) == [(rows[0][1], 3, 1, 2)]
    assert [(r.expected, r.found, r.lost) for r in lost.collect() if not r.text] == [(2, 1, 1)]
    before = spark.read.text(f"{scratch}/topic").count()
    assert harvest.republish_lost_comments(comments, f"{scratch}/topic", f"{scratch}/second").count() == 0
    assert spark.read.text(f"{scratch}/topic").count() == before == 8
