"""How far the sources of a language differ in the words they use.

Each source's words are stored as bitsets: for every count, the words that occur so often there.
Two sources are compared by the AND of their bitsets: the number of bits left says how many words
have one count here and the other there, and all of them add the same amount.  Words that a source
lacks follow by complement, from how many words have each count on the other side.

Words are numbered by frequency and their bitsets cut into blocks of 64, so a block holds few
different counts and the comparison is a join of blocks, whatever the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modwarden.llm import tokens
from modwarden.session import cut_lineage

SCALE = 1_000_000_000
#: Terms listed for each source.
TOP_TERMS = 10


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice of texts and group: each term's occurrences, and the texts that hold it."""
    table = tokens.byte_table(tokens.NO_LETTERS)
    for part in tokens.slices(batches, "text"):
        codes, words = tokens.number_words(part["text"], table)
        langs, sources = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
        text = np.cumsum(codes == 0) - 1
        group, example = tokens.merge(langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64))
        is_term = codes > 0
        codes, text = codes[is_term], text[is_term]
        cell, first = tokens.merge(group[text], codes)
        once = ~pd.Series(text * (len(words) + 1) + codes).duplicated().to_numpy()
        docs = np.bincount(cell[once], minlength=len(first))
        where = pa.array(example[group[text[first]]])
        yield pa.RecordBatch.from_arrays(
            [part["lang"].take(where), part["source"].take(where), words.take(pa.array(codes[first])).cast(pa.string()),
             pa.array(np.bincount(cell, minlength=len(first)), pa.int64()), pa.array(docs, pa.int64())],
            ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term, and documents that hold it, per source.

    Terms are runs of letters A-Z, in lower case, and of characters outside ASCII.
    """
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * terms))``, exact for any count."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", SCALE * wide(count + 2), wide(total + 2 * terms)))


def _gap(p: Column, q: Column) -> Column:
    """How much one term adds whose shares are ``p`` and ``q``; shares are near 10^9 at most, so squares fit."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _blocks(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, block, source, n, bits``: of each block of 64 terms, those with the same count in a source."""
    by_frequency = kept.repartitionByRange("lang", "total", "term").sortWithinPartitions("lang", "total", "term")
    numbered = cut_lineage(by_frequency.select("lang", "term", F.monotonically_increasing_id().alias("number")))
    block, bit = F.shiftright("number", 6), F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int"))
    return counts.join(numbered, ["lang", "term"]).groupBy("lang", block.alias("block"), "source", "n").agg(F.bit_or(bit).alias("bits"))


def _pairs(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of every two sources of a language.

    The sum over all terms starts as if both sources lacked every term.  Each source's counts then
    add what they change against a source without the term, and each joint cell what is left.
    """
    left = groups.select("lang", "terms", *[F.col(c).alias(f"a_{c}") for c in ("source", "total", "none")])
    right = groups.select("lang", *[F.col(c).alias(f"b_{c}") for c in ("source", "total", "none")])
    pairs = left.join(right, "lang").where("a_source <> b_source")
    neither = _gap(F.col("a_none"), F.col("b_none"))

    levels = blocks.groupBy("lang", F.col("source").alias("a_source"), "n").agg(F.sum(F.bit_count("bits")).alias("size"))
    p = _share(F.col("n"), F.col("a_total"), F.col("terms"))
    alone = pairs.join(levels, ["lang", "a_source"]).groupBy("lang", "a_source", "b_source").agg(
        F.sum(F.col("size") * (_gap(p, F.col("b_none")) - neither)).alias("alone"))

    shares = blocks.join(groups.select("lang", "source", "none", "total", "terms"), ["lang", "source"]).select(
        "lang", "block", "source", "none", "bits", _share(F.col("n"), F.col("total"), F.col("terms")).alias("p"))
    shares = cut_lineage(shares)
    a = shares.select("lang", "block", *[F.col(c).alias(f"a_{c}") for c in ("source", "none", "bits", "p")])
    b = shares.select("lang", "block", *[F.col(c).alias(f"b_{c}") for c in ("source", "none", "bits", "p")])
    together = F.bit_count(F.col("a_bits").bitwiseAND(F.col("b_bits")))
    extra = (_gap(F.col("a_p"), F.col("b_p")) - _gap(F.col("a_p"), F.col("b_none"))
             - _gap(F.col("a_none"), F.col("b_p")) + neither)
    cells = (a.join(b, ["lang", "block"]).where("a_source < b_source").withColumn("together", together).where("together > 0")
             .groupBy("lang", "a_source", "b_source").agg(F.sum(F.col("together") * extra).alias("cells")))

    turned = lambda df: df.select("lang", F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"), df.columns[-1])
    parts = alone.unionByName(turned(alone)).withColumnRenamed("alone", "part").unionByName(
        cells.unionByName(turned(cells)).withColumnRenamed("cells", "part"))
    summed = parts.groupBy("lang", "a_source", "b_source").agg(F.sum("part").alias("parts"))
    value = F.coalesce(F.col("terms") * neither + F.coalesce("parts", F.lit(0)), F.lit(0))
    return pairs.join(summed, ["lang", "a_source", "b_source"], "left").select(
        "lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"), value.cast("long").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 10, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source of a language differs from the others.

    Part ``pair`` ranks the other sources by their divergence, part ``term`` the ten terms that set
    the source apart from its whole language most.  Only terms in at least ``least_docs`` documents
    of the language count.  Null texts, languages and sources are empty strings; a repeated row
    counts as a document of its own, ties go by the item's bytes, and a source without any term
    still takes part.  An empty table gives an empty result.
    """
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    counts = cut_lineage(count_terms(docs))
    kept = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"))
                       .where(F.col("docs") >= least_docs).select("lang", "term", "total"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    of_kept = cut_lineage(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "total"))

    totals = of_kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    none = F.lit(0).cast("long")
    groups = cut_lineage(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left").select(
        "lang", "source", F.coalesce("n", none).alias("total"), F.coalesce("terms", none).alias("terms"), "lang_total")
        .withColumn("none", _share(none, F.col("total"), F.col("terms"))))

    p, q = _share(F.col("n"), F.col("g.total"), F.col("terms")), _share(F.col("t.total"), F.col("lang_total"), F.col("terms"))
    terms = (of_kept.alias("t").join(groups.alias("g"), ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
             .select("lang", "source", "item", _gap(F.col("p"), F.col("q")).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item")))
    listed = [_pairs(groups, _blocks(of_kept, kept)).withColumn("part", F.lit("pair")).withColumn("rank", rank),
              terms.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= TOP_TERMS)]
    return listed[0].unionByName(listed[1]).select("lang", "source", "part", "item", "value", "rank")
