"""Removal of repeated passages of lines.

From every line a chunk runs on until it holds enough text: a long line is a chunk of its own, a
short one goes together with the next line that has text.  Where a chunk ends thus depends on its
content alone, and equal passages are cut alike wherever they stand and whatever surrounds them.
Chunks overlap, so those that repeat cover a repeated passage line by line, from its first line to
its last.  Chunks are told apart by a SHA-256 digest of their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.llm.columns import let
from modwarden.session import cut_lineage

#: Characters that make a line a passage of its own; shorter ones, like headings, recur by chance.
LONG_LINE = 100
#: Lines without a letter or digit, like blank ones and brackets, separate text but are none.
HAS_TEXT = r"[\p{L}\p{N}]"


def chunk_lines(text: Column, long_line: int = LONG_LINE) -> Column:
    """``array<struct<start, end, digest>>``: the chunks of a text by their first and last line, from 0.

    A null text has no chunks, nor has one whose only line with text is short.
    """
    def chunks(lines: Column, ends: Column) -> Column:
        def chunk(end: Column, k: Column) -> Column:
            start = F.get(ends, k - 1)
            body = F.array_join(F.slice(lines, start["at"] + 1, end["at"] - start["at"] + 1), "\n")
            apart = (k == 0) | (start["long"] & end["long"] & (start["at"] < end["at"]))
            return F.when(~apart, F.struct(start["at"].alias("start"), end["at"].alias("end"),
                                           F.unhex(F.sha2(body, 256)).alias("digest")))

        return F.filter(F.transform(ends, chunk), lambda c: c.isNotNull())

    def ends(lines: Column) -> Column:
        """The lines with text, long ones twice, so that neighbours in this list bound a chunk."""
        def times(line: Column, at: Column) -> Column:
            long = F.length(line) >= long_line
            return F.array_repeat(F.struct(at.alias("at"), long.alias("long")),
                                  F.when(~line.rlike(HAS_TEXT), 0).when(long, 2).otherwise(1))

        return F.flatten(F.transform(lines, times))

    return let(F.split(text, "\n", -1), lambda lines: let(ends(lines), lambda found: chunks(lines, found)))


def drop_repeated_lines(docs: DataFrame, long_line: int = LONG_LINE,
                        id_col: str = "doc_id", text_col: str = "text", removed_out: str = "lines_removed") -> DataFrame:
    """``docs`` without the passages that occur earlier: two or more lines with text, or a long line.

    The first occurrence, by id and then by place in the text, stays.  ``lines_removed`` counts
    what went; a text that only repeats others becomes empty.  Null and empty texts, and texts
    of one short line, stay as they are.  Rows that share an id are treated alike, and a null id
    counts as the lowest.
    """
    places = cut_lineage(docs.select(F.col(id_col).alias("id"), F.explode(chunk_lines(F.col(text_col), long_line)).alias("chunk"))
                         .select("id", "chunk.*"))
    # written out, so that the join deals both sides itself and can split a very common chunk
    repeated = cut_lineage(places.groupBy("digest").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n"))
                           .where("n > 1").select("digest", "first"))
    # a chunk that overlaps its own first occurrence belongs to it
    later = places.join(repeated, "digest").where(~F.col("id").eqNullSafe(F.col("first.id")) | (F.col("start") > F.col("first.end")))
    dropped = later.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_ranges"))

    def rest(lines: Column) -> Column:
        gone = F.flatten(F.transform("_ranges", lambda r: F.sequence(r["start"], r["end"])))
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    left = let(let(F.split(F.col(text_col), "\n", -1), rest), lambda t: F.when(t.rlike(HAS_TEXT), t).otherwise(""))
    line_count = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    columns = [c for c in docs.columns if c != removed_out]
    joined = docs.join(dropped, docs[id_col] == dropped["_id"], "left").select(
        *columns, F.when(F.col("_ranges").isNull(), F.col(text_col)).otherwise(left).alias("_rest"))
    removed = line_count(F.col(text_col)) - F.when(F.col("_rest") == "", 0).otherwise(line_count(F.col("_rest")))
    return joined.select(
        *[F.col("_rest").alias(c) if c == text_col else F.col(c) for c in columns],
        F.when(F.col(text_col).eqNullSafe(F.col("_rest")), 0).otherwise(removed).cast("long").alias(removed_out))
