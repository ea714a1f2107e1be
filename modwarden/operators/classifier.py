"""A text classifier trained on moderator decisions, usable as a drop-in scorer.

Spark ML end to end: letter tokens of the cleaned text, unigram and
bigram hashing, IDF weighting and logistic regression.  Training and
scoring are distributed; the fitted pipeline is saved and reloaded like
any Spark ML model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.functions.text import clean_text

HOLDOUT_MODULUS = 5


def holdout(message_id: str = "message_id") -> F.Column:
    """Messages kept out of training: message_id mod 5 = 0."""
    return F.col(message_id) % HOLDOUT_MODULUS == 0


def _features(df: DataFrame) -> DataFrame:
    # A missing text is an empty document: the tokenizer does not accept nulls.
    return df.withColumn("clean_text", F.coalesce(clean_text(F.col("text")), F.lit("")))


def build_pipeline(num_features: int = 1 << 18) -> Pipeline:
    tokens = RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern="[^\\p{L}]+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="tokens", outputCol="bigrams")
    merged = SQLTransformer(statement="SELECT *, concat(tokens, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            maxIter=30, regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[tokens, bigrams, merged, tf, idf, lr])


def training_rows(accepted: DataFrame, review_labels: DataFrame) -> DataFrame:
    """``clean_text, label`` of the reviewed messages outside the hold-out set, one partition per core.

    Few of a topic's messages are reviewed, but they come from all of its partitions.  Each pass of
    the optimiser sends one gradient of all features per partition, so more of them only cost time.
    """
    train = (
        accepted.select("message_id", "text")
        .join(review_labels, "message_id")
        .where(~holdout("message_id"))
        .withColumn("label", (F.col("review_label") == "hate").cast("double"))
    )
    return _features(train).select("clean_text", "label").repartition(accepted.sparkSession.sparkContext.defaultParallelism)


def train_hate_classifier(accepted: DataFrame, review_labels: DataFrame) -> PipelineModel:
    """Fit on reviewed, accepted messages outside the hold-out set.

    Classes are weighted by inverse frequency so that a rare 'hate'
    label still moves the decision boundary.
    """
    # The fit passes over the training rows several times (class share, IDF, then the
    # optimiser), so the cleaned rows are kept for its duration instead of being decoded,
    # joined and cleaned again on every pass.
    train = training_rows(accepted, review_labels).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = train.agg(F.avg("label")).first()[0] or 0.5
        share = min(max(share, 1e-6), 1 - 1e-6)
        weighted = train.withColumn(
            "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / share)).otherwise(F.lit(0.5 / (1 - share)))
        )
        return build_pipeline().fit(weighted)
    finally:
        train.unpersist()


def predict_hate(model: PipelineModel, accepted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``message_id, p_hate, predicted`` for every accepted message, and the columns in ``keep``."""
    scored = model.transform(_features(accepted.select("message_id", "text", *keep)))
    p = vector_to_array("probability")[1]
    return scored.select(
        "message_id", p.alias("p_hate"),
        F.when(p >= 0.5, "hate").otherwise("normal").alias("predicted"), *keep,
    )


def classifier_scorer(model: PipelineModel, text_col: str = "text"):
    """A scorer for the moderation job backed by a trained model.

    Adds ``score = 1 - 2 * p_hate`` in [-1, 1] (lower is more hostile), so
    the usual threshold applies; every row and column is kept.
    """

    def score(df: DataFrame) -> DataFrame:
        has_clean = "clean_text" in df.columns
        source = F.col("_kept_clean_text") if has_clean else clean_text(F.col(text_col))
        base = df.withColumnRenamed("clean_text", "_kept_clean_text") if has_clean else df
        out = model.transform(base.withColumn("clean_text", F.coalesce(source, F.lit(""))))
        out = out.withColumn("score", 1.0 - 2.0 * vector_to_array("probability")[1]).drop("clean_text")
        if has_clean:
            out = out.withColumnRenamed("_kept_clean_text", "clean_text")
        return out.select(*[c for c in df.columns if c != "score"], "score")

    return score
