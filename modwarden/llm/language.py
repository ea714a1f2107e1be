"""Language identification, word first.

A known word scores its log frequency in each language.  An unseen word backs off to its longest
character n-grams that are known: five characters, then four, and so on.  A text's language is the
one with the highest sum over all its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from modwarden.session import cut_lineage

#: Labelled texts per language that a model is fitted on, chosen by a hash of the text.
TEXTS_PER_LANGUAGE = 5000
#: Most frequent words, and n-grams, that a model keeps; they bound what is sent to each task.
WORDS_KEPT = GRAMS_KEPT = 50_000
LONGEST_GRAM = 5
#: Distinct words whose scores a task remembers before it starts afresh.
REMEMBERED = 1_000_000
UNKNOWN = "und"

WORD = re.compile(r"[^\W\d_]+")


def letter_runs(token: str) -> list[str]:
    """The runs of letters in ``token``; signs like ½ and Ⅷ are numbers and belong to none."""
    found = WORD.findall(token)
    if all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in token).split()


@dataclass
class LanguageModel:
    """Log frequencies by language: one row of scores per known word and per n-gram."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray

    @cached_property
    def scorer(self) -> Scorer:
        """Made once in each worker process, so that its tasks share what it remembers."""
        return Scorer(self)


def _log_frequencies(counts: DataFrame, key: str, by_language: list[str], kept: int) -> tuple[list[str], np.ndarray]:
    """The ``kept`` most frequent keys and their smoothed log frequency in each language, less the mean."""
    rows = counts.orderBy(F.desc(sum(F.col(n) for n in by_language)), key).limit(kept).toPandas()
    n = rows[by_language].to_numpy(float) + 0.5
    scores = np.log(n / n.sum(axis=0)) if len(n) else n
    return rows[key].tolist(), (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32)


def _gram_counts(words: DataFrame, by_language: list[str]) -> DataFrame:
    """Counts of each n-gram of the words, a space at both ends included, from counts of the words."""
    size, start = F.length("padded"), F.col("start")
    grams = F.array(*[F.when(start + n - 1 <= size, F.substring("padded", start, F.lit(n)))
                      for n in range(1, LONGEST_GRAM + 1)])
    return (words.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" ")))
            .withColumn("start", F.explode(F.sequence(F.lit(1), size)))
            .select(*by_language, F.explode(grams).alias("gram")).where("gram <> ' '")
            .groupBy("gram").agg(*[F.sum(n).alias(n) for n in by_language]))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``texts_per_language`` labelled texts of each language.

    Rows without text or label are left out.  Without any labelled row the model knows no
    language and answers ``und`` to everything.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        empty = np.zeros((0, 0), np.float32)
        return LanguageModel([], [], empty, [], empty)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, texts_per_language / sizes[lang])])
    sample = known.where(F.expr("pmod(xxhash64(text), 1000000)") < share[F.col("lang")] * 1_000_000)
    by_language = [f"n{i}" for i in range(len(languages))]
    words = cut_lineage(
        sample.select("lang", F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")).where("word <> ''")
        .groupBy("word").agg(*[F.count_if(F.col("lang") == lang).alias(n) for n, lang in zip(by_language, languages)]))
    return LanguageModel(languages, *_log_frequencies(words, "word", by_language, WORDS_KEPT),
                         *_log_frequencies(_gram_counts(words, by_language), "gram", by_language, GRAMS_KEPT))


class Scorer:
    """Language scores of texts under a model."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        self.known = np.concatenate((model.word_scores, model.gram_scores))
        self.words = {word: i for i, word in enumerate(model.words)}
        self.grams = {gram: i for i, gram in enumerate(model.grams, len(self.words))}
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages) + 1), np.float32)

    def word(self, word: str) -> list[int]:
        """Rows of ``known`` whose mean scores one lower-case word: its own, or of its longest known n-grams."""
        if (known := self.words.get(word)) is not None:
            return [known]
        padded, grams = f" {word} ", self.grams
        for size in range(LONGEST_GRAM, 0, -1):
            if found := [grams[g] for i in range(len(padded) - size + 1) if (g := padded[i:i + size]) in grams]:
                return found
        return []

    def _learn(self, tokens: set[str]) -> None:
        """Remember the summed scores, and the number, of the words in each token."""
        known, sizes, owners, counts = [], [], [], np.zeros(len(tokens))
        for row, token in enumerate(tokens):
            words = letter_runs(token.lower())
            counts[row] = len(words)
            for found in map(self.word, words):
                known += found
                sizes.append(len(found))
                owners.append(row)
        sizes = np.array(sizes, np.int64)
        owners, weights = np.repeat(np.array(owners, np.int64), sizes), np.repeat(1 / np.maximum(sizes, 1), sizes)
        scores = self.known[np.array(known, np.int64)]
        sums = [np.bincount(owners, scores[:, i] * weights, len(tokens)) for i in range(len(self.languages))]
        first, end = len(self.rows), len(self.rows) + len(tokens)
        if end > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((end, self.scores.shape[1]), np.float32)))
        self.scores[first:end] = np.column_stack((*sums, counts))
        self.rows.update(zip(tokens, range(first, end)))

    def text(self, text: str | None) -> tuple[str, float]:
        """The best language and its posterior probability; ``und`` and 0 without any letter."""
        tokens = (text or "").split()
        if not tokens or not self.languages:
            return UNKNOWN, 0.0
        try:
            rows = [self.rows[t] for t in tokens]
        except KeyError:
            if len(self.rows) > REMEMBERED:
                self._forget()
            self._learn({t for t in tokens if t not in self.rows})
            rows = [self.rows[t] for t in tokens]
        *totals, words = self.scores[rows].sum(axis=0, dtype=float)
        if not words:
            return UNKNOWN, 0.0
        best = int(np.argmax(totals))
        return self.languages[best], float(1 / np.exp(np.array(totals) - totals[best]).sum())


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    Null texts and texts without letters get ``und`` and 0.  Columns of ``docs`` that are named
    like an output are replaced; all others pass through.
    """
    kept = [c for c in docs.columns if c not in (lang_out, score_out)]
    text_at = len(kept)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer
        for batch in batches:
            found = [scorer.text(t.as_py()) for t in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:text_at], pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*kept, lang_out, score_out])

    schema = StructType([docs.schema[c] for c in kept]
                        + [StructField(lang_out, StringType()), StructField(score_out, DoubleType())])
    return docs.select(*kept, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)
