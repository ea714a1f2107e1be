"""Labels, routes and the result shape."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.functions.timestamps import parse_comment_time
from modwarden.schemas import RESULT_FIELDS

HATE_THRESHOLD = -0.6
FLAGGED_TABLE = "hate_comments"
NORMAL_TABLE = "normal_comments"


def sentiment_label(score: Column, threshold: float = HATE_THRESHOLD) -> Column:
    """'NA' for a failed score (null or NaN), 'hate' when score <= threshold, else 'normal'.

    The unrounded double is compared, so the threshold itself is hate.
    """
    return (
        F.when(score.isNull() | F.isnan(score), F.lit("NA"))
        .when(score <= F.lit(float(threshold)), F.lit("hate"))
        .otherwise(F.lit("normal"))
    )


def label_sentiment(df: DataFrame, threshold: float = HATE_THRESHOLD, score_col: str = "score") -> DataFrame:
    """Add ``sentiment``; an incoming sentiment column is replaced."""
    return df.withColumn("sentiment", sentiment_label(F.col(score_col), threshold))


def is_flagged(sentiment: Column | None = None) -> Column:
    """The flagged branch: exactly the rows labelled 'hate' (a null label is not)."""
    s = F.col("sentiment") if sentiment is None else sentiment
    return s.eqNullSafe("hate")


def route_comments(df: DataFrame) -> DataFrame:
    """Add ``branch``: 'flagged' for hate rows, 'rest' for every other row."""
    return df.withColumn("branch", F.when(is_flagged(), "flagged").otherwise("rest"))


def split_routes(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(flagged, rest): disjoint, and together every row."""
    p = is_flagged()
    return df.where(p), df.where(~p)


def table_name(flagged_table: str = FLAGGED_TABLE, normal_table: str = NORMAL_TABLE) -> Column:
    return F.when(is_flagged(), flagged_table).otherwise(normal_table)


def project_results(
    df: DataFrame, keep: list[str] | None = None, na_as_nan: bool = False, wire: bool = False
) -> DataFrame:
    """Conform moderated comments to the eight result columns.

    ``timestamp`` is parsed strictly (ISO-8601 to UTC, else null); the text
    is the original one.  ``keep`` names extra leading columns such as
    message_id.  ``na_as_nan`` writes failed scores as NaN instead of null.
    ``wire`` gives the topic form instead: the original time string, and
    ``extras`` kept for re-encoding.
    """
    score = F.col("score").cast("double")
    if na_as_nan:
        score = F.coalesce(score, F.lit(float("nan")))
    cols = [F.col(k) for k in (keep or [])]
    cols += [F.col("timestamp") if wire else parse_comment_time("timestamp").alias("timestamp")]
    cols += [F.col(f) for f in RESULT_FIELDS if f not in ("timestamp", "score", "sentiment")]
    cols += [score.alias("score"), F.col("sentiment")]
    if wire and "extras" in df.columns:
        cols.append(F.col("extras"))
    return df.select(*cols)
