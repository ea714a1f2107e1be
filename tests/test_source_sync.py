"""Stored comments kept in step with their source."""

from modwarden.plans import moderation, source_sync


def test_deleted_and_edited_comments(spark, scratch):
    # made-up comments and a made-up lexicon
    scorer = moderation.lexicon_scorer(spark.createDataFrame([("idiot", -4, True), ("kind", 2, True)], "term string, weight int, active boolean"))
    texts = {"a": "you idiot", "b": "so kind", "c": None, "d": "fine", "e": "idiot", "f": None}
    comments = [(i, "v", "u", "2026-03-02", t) for i, t in texts.items()]
    source_sync.store_comments(spark.createDataFrame(comments, "comment_id string, video_id string, user_id string, published_at string, text string"),
                               scorer, scratch)

    def sync(now):
        crawl = spark.createDataFrame(list(now.items()), "comment_id string, text string")
        changes = {r.comment_id: tuple(r)[1:] for r in source_sync.sync_source_changes(spark, crawl, scorer, scratch).collect()}
        assert source_sync.sync_source_changes(spark, crawl, scorer, scratch).count() == 0
        stored = source_sync.read_comments(spark, scratch).collect()
        assert len({r.comment_id for r in stored}) == len(stored)
        for r in stored:
            assert r.table_name == ("hate_comments" if "idiot" in (r.text or "").lower() else "normal_comments")
        assert {r.comment_id: r.text for r in stored} == {i: t for i, t in now.items() if i != "new"}
        return changes

    first = {"b": "so kind", "c": None, "d": "fine idiot", "e": "Idiot", "f": "kind", "new": "unknown"}
    assert sync(first) == {"a": ("v", "deleted", "hate", None), "d": ("v", "edited", "normal", "hate"),
                           "e": ("v", "edited", "hate", "hate"), "f": ("v", "edited", "NA", "normal")}
    # a comment edited before can change again, and the whole copy stands for all changes so far
    assert sync({**first, "d": "fine"}) == {"d": ("v", "edited", "hate", "normal")}
    before = sorted(map(repr, source_sync.read_comments(spark, scratch).collect()))
    source_sync.compact(spark, scratch)
    assert sorted(map(repr, source_sync.read_comments(spark, scratch).collect())) == before
    assert sync({"d": "fine"}).keys() == {"b", "c", "e", "f"}
