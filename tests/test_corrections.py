"""Result tables corrected after review."""

from pyspark.sql import functions as F
from modwarden.plans import corrections, moderation, relabel
from modwarden.plans.moderation import ModerationSinks
from modwarden.sources.tables import read_table
from paths import data


def moderated(spark, folder, scratch):
    sinks = ModerationSinks.under(scratch)
    scorer = moderation.lexicon_scorer(read_table(spark, folder, "lexicon_terms"))
    moderation.moderate_batch(read_table(spark, folder, "comment_messages"), scorer, sinks)
    return moderation.read_staged(spark, sinks)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_edited_lexicon_moves_only_what_it_touches(spark, scratch):
    folder, current = data("odd"), read_table(spark, data("odd"), "lexicon_terms")
    # a made-up former lexicon: a third of the terms inactive, another third weighted otherwise
    former = current.withColumn("active", F.when(F.col("term_id") % 3 == 0, ~F.col("active")).otherwise(F.col("active"))).withColumn(
        "weight", F.when(F.col("term_id") % 3 == 1, F.col("weight") + 1).otherwise(F.col("weight")))
    messages = read_table(spark, folder, "comment_messages")
    scored = {}
    for name, terms in (("former", former), ("current", current)):
        sinks = ModerationSinks.under(f"{scratch}/{name}")
        moderation.moderate_batch(messages, moderation.lexicon_scorer(terms), sinks)
        scored[name] = moderation.read_staged(spark, sinks)
    relabel.store_results(scored["former"], former, f"{scratch}/results")
    changes = {r.message_id: tuple(r)[1:] for r in relabel.apply_lexicon(spark, current, f"{scratch}/results", f"{scratch}/alerts").collect()}

    old, new = ({r.message_id: (r.score, r.sentiment) for r in scored[name].collect()} for name in ("former", "current"))
    assert changes == {i: (old[i][0], new[i][0], old[i][1], new[i][1]) for i in old if old[i][0] != new[i][0]} and changes
    for table in ("hate_comments", "normal_comments"):
        expected = spark.read.parquet(f"{scratch}/current/{table}").drop("batch_id")
        assert rows(corrections.read_corrected_table(spark, f"{scratch}/results/tables", table)) == rows(expected)
    alerts = spark.read.text(f"{scratch}/alerts")
    sent = alerts.count()
    assert sent == sum(c[2:] == ("normal", "hate") for c in changes.values())
    assert relabel.apply_lexicon(spark, current, f"{scratch}/results", f"{scratch}/alerts").count() == 0
    assert spark.read.text(f"{scratch}/alerts").count() == sent
