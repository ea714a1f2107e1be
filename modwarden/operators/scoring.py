"""Sentiment scorers.

A scorer is any ``DataFrame -> DataFrame`` that adds ``score double`` in
[-1, 1] (null when scoring failed) and keeps every row.

* :class:`LexiconScorer` -- the default: a weighted word lexicon applied
  with native array expressions, exact and deterministic.
* :func:`score_with_service` -- calls an external sentiment service per
  comment through an Arrow-batched iterator UDF, one client per task.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modwarden.functions.text import trim_whitespace
from modwarden.session import cut_lineage

# Token: a maximal run of letters (Unicode general category L).
NON_LETTER_RUN = "[^\\p{L}]+"

# Lexicons up to this many distinct terms are inlined into the plan (a few MB at
# most); larger ones are joined instead.
MAX_INLINE_TERMS = 50_000
# Spark searches a map entry by entry, so an inlined lexicon is an array of maps of
# about this many terms each, addressed by the term's hash.
TERMS_PER_BUCKET = 4


def prepare_lexicon(terms: DataFrame) -> DataFrame:
    """``term, weight``: active rows, term lower-cased and trimmed, lowest weight per term."""
    norm = trim_whitespace(F.lower(F.col("term")))
    return (
        terms.where(F.col("active"))
        .select(norm.alias("term"), F.col("weight").cast("int").alias("weight"))
        .where(F.col("term") != "")
        .groupBy("term")
        .agg(F.min("weight").alias("weight"))
    )


def letter_tokens(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, NON_LETTER_RUN), lambda t: t != "")


def score_from_sum(s: Column) -> Column:
    """Squash a summed weight into (-1, 1); one word of weight -3 gives exactly -0.6."""
    d = s.cast("double")
    return d / F.sqrt(d * d + F.lit(16.0))


@dataclass
class LexiconScorer:
    """Score ``clean_text`` by summing lexicon weights over its letter tokens.

    Adds ``hits int`` (matching token occurrences), ``s bigint`` (their
    summed weight) and ``score double``.  A null text has no score; every
    other text has one.
    """

    lexicon: DataFrame          # term, weight (see prepare_lexicon)
    text_col: str = "clean_text"
    max_inline_terms: int = MAX_INLINE_TERMS

    def __post_init__(self) -> None:
        self._buckets: Column | None = None
        self._size: int | None = None

    def weight_lookup(self) -> Callable[[Column], Column] | None:
        """Term -> weight as a column expression, or None for a lexicon that must be joined."""
        if self._size is None:
            self._size = self.lexicon.count()
            if self._size <= self.max_inline_terms:
                # The size was just checked, so only a bounded lexicon reaches the driver.
                self._count = max(1, self._size // TERMS_PER_BUCKET)
                maps: list[dict[str, int]] = [{} for _ in range(self._count)]
                for r in self.lexicon.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(self._count))).collect():
                    maps[r["bucket"]][r["term"]] = int(r["weight"])
                self._buckets = F.from_json(F.lit(json.dumps(maps)), "array<map<string,bigint>>")
        if self._buckets is None:
            return None
        return lambda t: F.try_element_at(F.get(self._buckets, F.pmod(F.xxhash64(t), F.lit(self._count)).cast("int")), t)

    def __call__(self, df: DataFrame) -> DataFrame:
        weight_of = self.weight_lookup()
        if weight_of is not None:
            weights = F.filter(
                F.transform(letter_tokens(self.text_col), weight_of),
                lambda w: w.isNotNull(),
            )
            # The matched weights are computed once; hits and s both read that column.
            w = F.col("_weights")
            out = df.withColumn("_weights", weights).withColumn("hits", F.size(w).cast("int")).withColumn(
                "s", F.aggregate(w, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
            )
            return out.drop("_weights").withColumn("score", score_from_sum(F.col("s")))
        return self._score_by_join(df)

    def _score_by_join(self, df: DataFrame) -> DataFrame:
        """Large lexicons: explode tokens, join on the term, sum per row.

        Rows are keyed by a generated id so that the grouped sum can be
        joined back without assuming a unique column in the input.  The
        keyed rows are checkpointed first: a generated id is only stable
        if both uses read the same materialised rows.
        """
        keyed = cut_lineage(df.withColumn("_row", F.monotonically_increasing_id()))
        tokens = keyed.select("_row", F.explode(letter_tokens(self.text_col)).alias("term"))
        sums = (
            tokens.join(self.lexicon, "term")
            .groupBy("_row")
            .agg(F.count("*").cast("int").alias("hits"), F.sum("weight").cast("bigint").alias("s"))
        )
        out = keyed.join(sums, "_row", "left").drop("_row")
        known = F.col(self.text_col).isNotNull()
        out = out.withColumn("hits", F.when(known, F.coalesce("hits", F.lit(0)))).withColumn(
            "s", F.when(known, F.coalesce("s", F.lit(0).cast("bigint"))))
        return out.withColumn("score", score_from_sum(F.col("s")))


def term_occurrences(scorer: "LexiconScorer", df: DataFrame, key: str) -> DataFrame:
    """``key, term, occurrences``: per row, how often each lexicon term occurs in it.

    With an inlined lexicon only the matching tokens are exploded, so the
    rows that reach the shuffle are hits, not every word of every comment.
    """
    weight_of = scorer.weight_lookup()
    tokens = letter_tokens(scorer.text_col)
    if weight_of is not None:
        matched = F.filter(tokens, lambda t: weight_of(t).isNotNull())
        exploded = df.select(key, F.explode(matched).alias("term"))
    else:
        exploded = df.select(key, F.explode(tokens).alias("term")).join(
            scorer.lexicon.select("term"), "term", "left_semi"
        )
    return exploded.groupBy(key, "term").agg(F.count("*").alias("occurrences"))


SentimentClient = Callable[[str], float]


def score_with_service(
    df: DataFrame,
    client_factory: Callable[[], SentimentClient],
    text_col: str = "clean_text",
    out_col: str = "score",
    calls_at_once: int = 8,
    attempts: int = 1,
) -> DataFrame:
    """Score each text with an external service; a failed call leaves ``score`` null.

    ``client_factory`` runs once per task on the executor and returns a callable ``text -> score``
    that several threads may use: each task keeps up to ``calls_at_once`` calls under way, so the
    time is not spent waiting for one answer after the other.  Each text is sent as plain text, and
    once if several rows of a batch have it.  A call that raises is repeated until ``attempts`` are
    used up; then only the rows with its text stay without a score.  Failing to create the client
    fails the task.  The UDF is marked non-deterministic so that Spark neither re-orders nor
    duplicates calls across branches of the plan; persist or stage the result before fanning it out
    to several sinks so each comment is billed once.
    """

    @F.pandas_udf(T.DoubleType())
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        client = client_factory()

        def score(text: str) -> float | None:
            for _ in range(attempts):
                try:
                    return float(client(text))
                except Exception:
                    continue
            return None

        with ThreadPoolExecutor(calls_at_once) as pool:
            for texts in batches:
                distinct = texts.dropna().unique()
                scores = dict(zip(distinct, pool.map(score, distinct)))
                yield pd.Series([scores.get(t) for t in texts], dtype="float64")

    return df.withColumn(out_col, _score.asNondeterministic()(F.col(text_col)))
