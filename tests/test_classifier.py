import numpy as np
import pytest
from pyspark.sql import functions as F

from paths import data
from modwarden import jobs
from modwarden.operators import classifier


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):  # average ranks over ties
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = np.asarray(labels, dtype=bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_held_out_auc_and_reuse(spark, scratch):
    folder = data("sf0.1")
    accepted = jobs._accepted(spark, folder)
    labels = jobs._review_labels(spark, folder)
    model = classifier.train_hate_classifier(accepted, labels)
    model.write().overwrite().save(f"{scratch}/model")
    from pyspark.ml import PipelineModel
    reloaded = PipelineModel.load(f"{scratch}/model")
    pred = classifier.predict_hate(reloaded, accepted)
    assert pred.count() == accepted.count()
    assert pred.where((F.col("p_hate") < 0) | (F.col("p_hate") > 1)).count() == 0
    held = pred.join(labels, "message_id").where(classifier.holdout("message_id")).toPandas()
    pos = held.review_label == "hate"
    if pos.sum() < 30 or (~pos).sum() < 30:
        pytest.skip("held-out set too small to measure")
    assert _auc(held.p_hate.to_numpy(), pos.to_numpy()) >= 0.80


def test_training_ignores_held_out_labels(spark):
    folder = data("sf0.01")
    accepted = jobs._accepted(spark, folder)
    labels = jobs._review_labels(spark, folder)
    a = classifier.predict_hate(classifier.train_hate_classifier(accepted, labels), accepted)
    flipped = labels.withColumn(
        "review_label",
        F.when(classifier.holdout("message_id"),
               F.when(F.col("review_label") == "hate", "normal").otherwise("hate")).otherwise(F.col("review_label")))
    b = classifier.predict_hate(classifier.train_hate_classifier(accepted, flipped), accepted)
    diff = a.join(b.withColumnRenamed("p_hate", "p2"), "message_id").where(F.abs(F.col("p_hate") - F.col("p2")) > 1e-9)
    assert diff.count() == 0


def test_trained_model_as_moderation_scorer(spark):
    from modwarden.operators import messages
    from modwarden.plans import moderation
    from modwarden.sources.tables import read_table

    folder = data("sf0.01")
    model = classifier.train_hate_classifier(jobs._accepted(spark, folder), jobs._review_labels(spark, folder))
    scorer = classifier.classifier_scorer(model)
    raw = read_table(spark, folder, "comment_messages")
    scored = moderation.moderate(raw, scorer)
    rows = scored.select("message_id", "clean_text", "score", "sentiment").collect()
    assert len(rows) == messages.accepted(messages.decode_comments(raw)).count()
    assert all(-1.0 <= r.score <= 1.0 for r in rows)
    assert all(r.sentiment == ("hate" if r.score <= -0.6 else "normal") for r in rows)


def test_training_needs_no_partition_per_input_file(spark):
    messages = spark.range(0, 300, 1, 64).select(F.col("id").alias("message_id"), F.lit("made-up comment").alias("text"))
    rows = classifier.training_rows(messages, messages.select("message_id", F.lit("hate").alias("review_label")))
    assert rows.count() == 240 and rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_stored_messages_are_decoded_once_for_scoring(spark):
    scored = jobs.train_hate_classifier(spark, data("sf0.01"))
    assert "parse_json" not in scored._jdf.queryExecution().executedPlan().toString()
    accepted = jobs._accepted(spark, data("sf0.01"))
    assert scored.count() == accepted.count() == scored.join(accepted, "message_id").count()
