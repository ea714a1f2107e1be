import pytest

from paths import data
from modwarden import jobs
from modwarden.operators import search, threads
from modwarden.sources.tables import read_table


def test_top_videos_two_ways(spark):
    responses = read_table(spark, data("sf0.01"), "search_responses")
    a = search.take_top_videos(responses)
    b = search.take_top_videos_by_window(search.read_search_results(responses))
    assert sorted(a.collect()) == sorted(b.select(*a.columns).collect())


def test_scans_read_only_needed_fields(spark):
    import re

    def read_schemas(df):
        return re.findall(r"ReadSchema: (struct<[^\n]*)", df._jdf.queryExecution().executedPlan().toString())

    for s in read_schemas(jobs.flatten_comment_threads(spark, data("sf0.01"))):
        assert "textOriginal" not in s and "updatedAt" not in s
    for s in read_schemas(jobs.take_top_videos(spark, data("sf0.01"))):
        assert "etag" not in s and "channelTitle" not in s
    for s in read_schemas(jobs.duplicate_deliveries(spark, data("sf0.01"))):
        assert "data" not in s
