"""Collocations: phrases whose words occur together far more often than apart.

The search grows phrases word by word, best first.  A phrase can't occur more often than what it
begins with, so the count of a beginning bounds the score of everything that grows from it; the
count of an end does the same from the other side.  Each language starts with a high floor, and
only beginnings and ends that can still reach it are grown.  Once enough phrases at or above the
floor survive, the language is settled; otherwise its floor sinks and the search goes on.

Phrases are counted in the tasks that read the texts and merged by a shuffle.  What may grow is
sent to the tasks as a bitmap of fixed size.  Phrases that share a bit only cost a needless count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from modwarden.llm import tokens
from modwarden.session import cut_lineage

LONGEST = 4
#: A phrase that a longer one contains goes if the longer one has this share of its occurrences.
CONTAINED_PERCENT = 80
SCALE = 2_000_000
#: Size of the bitmap that tasks get: 32 MB, whatever the size of the input.
MAP_BITS = 1 << 28
SEGMENT_BITS = 1 << 15
#: What the bitmap says about a phrase, each in a bit of its own.
FREQUENT, OPENS, CLOSES = range(3)
FACTS = 4

BREAKS = b".,;:!?\n\x0b\x0c\r"
COUNTS = "lang string, phrase string, a long"


def _rotated(h: np.ndarray) -> np.ndarray:
    return (h << np.uint64(13)) | (h >> np.uint64(51))


def _place(lang: Column, phrase: Column) -> Column:
    """Where a phrase's facts begin in the bitmap; :func:`_grown` computes the same with numpy."""
    def add(h: Column, word: Column) -> Column:
        return F.shiftleft(h, 13).bitwiseOR(F.shiftrightunsigned(h, 51)).bitwiseXOR(F.xxhash64(word))

    return F.pmod(F.aggregate(F.split(phrase, " "), F.xxhash64(lang), add), F.lit(MAP_BITS // FACTS)) * FACTS


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxh64_intdigest(v, 42) for v in values.to_pylist()), np.uint64, len(values))


def _grown(h: np.ndarray, length: int, known: np.ndarray) -> np.ndarray:
    """Which of the phrases of ``length`` words are worth a count, by the facts of the shorter ones in them.

    ``h`` holds the hash of each text's language in its first row and of each word in its second.
    """
    def facts(words: int, fact: int) -> np.ndarray:
        n = h.shape[1] - words + 1
        state = h[0, :n]
        for k in range(words):
            state = _rotated(state) ^ h[1, k:k + n]
        # Spark's remainder of a signed number is the same, since the bitmap's size is a power of two
        at = state % np.uint64(MAP_BITS // FACTS) * np.uint64(FACTS) + np.uint64(fact)
        return (known[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    n = h.shape[1] - length + 1
    within = min(length - 1, 2)
    frequent = facts(within, FREQUENT)
    worth = facts(length - 1, OPENS)[:n] | facts(length - 1, CLOSES)[1:]
    for k in range(length - within + 1):
        worth &= frequent[k:k + n]
    return worth


def _counter(length: int, known) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    table = tokens.byte_table(b"", BREAKS)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tokens.slices(batches, "text"):
            langs = part["lang"].dictionary_encode()
            # a text's breaks and beginning look alike, so texts are numbered one language at a time
            for lang, name in enumerate(langs.dictionary):
                texts = part["text"].filter(pc.equal(langs.indices, lang))
                codes, words = tokens.number_words(texts, table)
                if len(codes) < length:
                    continue
                n = len(codes) - length + 1
                fits = codes[:n] > 0
                for k in range(1, length):
                    fits &= codes[k:k + n] > 0
                if known is not None:
                    hashes = np.stack([np.full(len(codes), _hashes(pa.array([name.as_py()]))[0]), _hashes(words)[codes]])
                    fits &= _grown(hashes, length, known.value)
                at = np.flatnonzero(fits)
                numbers, example = tokens.merge(*[codes[at + k] for k in range(length)])
                parts = [words.take(pa.array(codes[at[example] + k])) for k in range(length)]
                phrases = parts[0] if length == 1 else pc.binary_join_element_wise(*parts, b" ")
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(name, len(example)), phrases.cast(pa.string()), pa.array(np.bincount(numbers), pa.int64())],
                    ["lang", "phrase", "a"])

    return count


def count_phrases(texts: DataFrame, length: int, known=None) -> DataFrame:
    """``lang, phrase, a``: how often each phrase of ``length`` words occurs, if ``known`` lets it grow."""
    return texts.mapInArrow(_counter(length, known), COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _bitmap(phrases: DataFrame):
    """The facts of ``phrases`` (``lang, phrase, opens, closes``) as a bitmap that tasks share."""
    facts = F.array(F.lit(FREQUENT), F.when(F.col("opens"), OPENS), F.when(F.col("closes"), CLOSES))
    bits = phrases.select(_place(F.col("lang"), F.col("phrase")).alias("at"), F.explode(F.array_compact(facts)).alias("fact"))
    segments = (bits.select((F.col("at") + F.col("fact")).alias("bit"))
                .groupBy(F.floor(F.col("bit") / SEGMENT_BITS).alias("segment"))
                .agg(F.bitmap_construct_agg(F.col("bit") % SEGMENT_BITS).alias("bits")))
    known = np.zeros(MAP_BITS // 8, np.uint8)
    for row in segments.collect():
        start = row.segment * (SEGMENT_BITS // 8)
        known[start:start + SEGMENT_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(known)


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _score(a: Column, apart: Column) -> Column:
    """``floor(2000000 * a / apart)`` without overflow."""
    return F.call_function("div", SCALE * _exact(a), _exact(apart))


def _with_ends(phrases: DataFrame, words: DataFrame, floors: DataFrame) -> DataFrame:
    """``phrases`` with the counts of their first and last word, and whether they can begin or end a phrase at the floor."""
    ends = words.select("lang", F.col("phrase").alias("word"), F.col("a").alias("alone"))
    for end, index in (("first", 1), ("last", -1)):
        phrases = phrases.withColumn("word", F.substring_index("phrase", " ", index)).join(
            ends.withColumnRenamed("alone", end), ["lang", "word"]).drop("word")
    reaches = lambda end: SCALE * _exact(F.col("a")) >= F.col("floor") * _exact(F.col("a") + F.col(end))
    return phrases.join(floors, "lang").withColumn("opens", reaches("first")).withColumn("closes", reaches("last"))


def _floors(pairs: DataFrame, enough: int) -> DataFrame:
    """``lang, floor``: a score that about ``enough`` pairs of words reach, or 0 where there are fewer."""
    step = 1000
    steps = pairs.groupBy("lang", F.floor(_score(F.col("a"), F.col("first") + F.col("last")) / step).alias("step")).count()
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    reached = F.max(F.when(F.col("above") >= enough, F.col("step") * step))
    return steps.withColumn("above", above).groupBy("lang").agg(F.coalesce(reached, F.lit(0)).cast("int").alias("floor"))


def _survivors(words: DataFrame, phrases: DataFrame) -> DataFrame:
    """Phrases whose weakest cut reaches the floor and that no longer phrase stands for."""
    counts = words.select("lang", "phrase", "a").unionByName(phrases.select("lang", "phrase", "a"))
    split, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    likely = phrases.where("opens AND closes").select("lang", "phrase", "a", "floor", size.alias("size"), split.alias("words"))
    cuts = likely.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "floor", "size", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"))
    for part, count in (("head", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    # a part without a count could not reach the floor, so neither can the phrase
    scored = cuts.groupBy("lang", "phrase", "a", "floor", "size").agg(weakest, F.count("*").alias("cuts")).where(
        "cuts = size - 1 AND cut.score >= floor")

    inner = F.array(F.array_join(F.slice(split, F.lit(1), size - 1), " "), F.array_join(F.slice(split, F.lit(2), size - 1), " "))
    longer = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * _exact(F.col("longer")) < CONTAINED_PERCENT * _exact(F.col("a")))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "floor")


def _first(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` of each language with their rank; each share of a language is cut first, so no task sorts it whole."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    ahead = spread.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    return ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to four words of each language.

    Words are what blanks separate, with A-Z in lower case; no phrase crosses a punctuation mark or
    a line end.  ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut and ``n``
    all words of the language.  Phrases with fewer than ``least`` occurrences don't count.  A null
    language is ``und``, a null text is empty; repeated rows count each time, and without rows or
    frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    counted = cut_lineage(count_phrases(texts, 1).select(
        "lang", F.when(F.col("a") >= least, F.col("phrase")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.sum("a").alias("a")))
    sizes = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    words = counted.where("phrase IS NOT NULL")
    known = _bitmap(words.select("lang", "phrase", F.lit(True).alias("opens"), F.lit(True).alias("closes")))
    pairs = cut_lineage(count_phrases(texts, 2, known).where(F.col("a") >= least))
    known.destroy()

    settled, enough, open_pairs = [], 4 * top, pairs
    while not open_pairs.isEmpty():
        nowhere = open_pairs.select("lang").distinct().withColumn("floor", F.lit(0))
        floors = cut_lineage(_floors(_with_ends(open_pairs, words, nowhere), enough))
        phrases = grown = cut_lineage(_with_ends(open_pairs, words, floors))
        for length in range(3, LONGEST + 1):
            known = _bitmap(phrases)
            # nothing of a settled language is in the bitmap, so its texts count nothing
            longer = count_phrases(texts, length, known).where(F.col("a") >= least)
            grown = cut_lineage(_with_ends(longer, words, floors))
            known.destroy()
            phrases = phrases.unionByName(grown)
        found = cut_lineage(_survivors(words, phrases))
        done = cut_lineage(floors.join(found.groupBy("lang").count(), "lang", "left").where(
            (F.col("floor") == 0) | (F.col("count") >= top)).select("lang"))
        settled.append(found.join(done, "lang", "left_semi"))
        open_pairs = cut_lineage(open_pairs.join(done, "lang", "left_anti"))
        enough *= 8
    if not settled:
        return sizes.limit(0).selectExpr("lang", "1 AS rank", "lang AS phrase", "n AS a", "n AS l", "n AS r", "n", "n AS score").select(
            "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return _first(found, top).join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
