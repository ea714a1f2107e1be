"""Conversations rebuilt from messages that quote each other.

Each message is parsed into its own text and its quoted passages, with the number of quote marks
before them.  Passages are compared by a digest of their words, so re-wrapped lines still match.
A message answers the one whose passages it quotes at the lowest level; following these answers
to the first message gives the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.session import cut_lineage

MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
INTRODUCTION = re.compile(r"^(?:On|Am|Le|El)\b.*(?:wrote|schrieb.*|a écrit|escribió)\s*:\s*$")
#: A longer conversation is returned in parts of so many messages.
MESSAGES_PER_PART = 200


def passage_digest(lines: list[str]) -> bytes:
    """Digest of the words of a passage, whatever their case and spacing."""
    return hashlib.blake2b(" ".join(" ".join(lines).split()).lower().encode(), digest_size=16).digest()


def parse(text: str) -> tuple[str, list[bytes], list[tuple[int, bytes]]]:
    """A message's own text, the digests of its own passages, and its quoted passages with their level.

    A passage ends at a blank line or where the level changes.  A line that introduces a quote
    ("On Monday Ann wrote:") belongs to neither.
    """
    passages: list[tuple[int, list[str]]] = []
    own: list[str] = []
    level, open_lines = 0, None
    for line in text.split("\n"):
        marks = MARKS.match(line)
        depth, rest = (marks[0].count(">"), line[marks.end():]) if marks else (0, line)
        if depth and not level and own and INTRODUCTION.match(own[-1]):
            own.pop()
            if open_lines:
                open_lines.pop()
        if not rest.strip():
            open_lines = None
        elif open_lines is None or depth != level:
            open_lines = [rest]
            passages.append((depth, open_lines))
        else:
            open_lines.append(rest)
        level = depth
        if not depth:
            own.append(line)
    digests = [(depth, passage_digest(lines)) for depth, lines in passages if lines]
    return ("\n".join(own).strip("\n"), [d for depth, d in digests if not depth],
            [(depth, d) for depth, d in digests if depth])


def _parsed(messages: DataFrame, id_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [parse(t.as_py() or "") for t in batch.column(3)]
            quotes = [[{"level": depth, "passage": d} for depth, d in r[2]] for r in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.list_(pa.binary())),
                 pa.array(quotes, pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.binary())])))],
                ["id", "scope", "role", "body", "own", "quotes"])

    return messages.mapInArrow(run, f"id {id_type}, scope string, role string, body string, own array<binary>, "
                                    "quotes array<struct<level:int,passage:binary>>")


def _answers(parsed: DataFrame) -> DataFrame:
    """``id, parent``: the earlier message that each message quotes most at its lowest matching level."""
    said = parsed.select("scope", F.explode("own").alias("passage"), "id").groupBy("scope", "passage").agg(
        F.min("id").alias("source"))
    quoted = parsed.select("id", "scope", F.inline("quotes"))
    matched = quoted.join(said, ["scope", "passage"]).where("source < id")
    counted = matched.groupBy("id", "source").agg(F.min("level").alias("level"), F.count("*").alias("n"))
    return counted.groupBy("id").agg(F.max_by("source", F.struct(-F.col("level"), "n", "source")).alias("parent"))


def _first_messages(answers: DataFrame) -> DataFrame:
    """``id, first, depth``: where the chain of answers from each message ends, and its length.

    Every round doubles how far each message sees, so the longest chain takes few rounds.
    """
    seen = cut_lineage(answers.select("id", F.col("parent").alias("first"), F.lit(1).cast("long").alias("depth")))
    while True:
        ahead = seen.select(F.col("id").alias("first"), F.col("first").alias("next"), F.col("depth").alias("more"))
        farther = cut_lineage(seen.join(ahead, "first", "left").select(
            "id", F.coalesce("next", "first").alias("first"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved")))
        seen = farther.drop("moved")
        if farther.where("moved").isEmpty():
            return seen


def _numbered(messages: DataFrame) -> DataFrame:
    """``position`` of each message in its conversation.  Rows are ranked over the whole table by
    ranges, so a long conversation is spread over several tasks."""
    ranked = cut_lineage(messages.repartitionByRange("conversation_id", "id").sortWithinPartitions(
        "conversation_id", "id").withColumn("at", F.monotonically_increasing_id()))
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before, offsets = 0, [F.lit(-1), F.lit(0)]
    for r in ranked.groupBy(part.alias("part")).count().orderBy("part").collect():
        offsets += [F.lit(r.part), F.lit(before)]
        before += r["count"]
    placed = ranked.withColumn("rank", F.create_map(*offsets)[part] + row)
    starts = placed.groupBy("conversation_id").agg(F.min("rank").alias("start"))
    return placed.join(starts, "conversation_id").withColumn("position", F.col("rank") - F.col("start"))


def chat_text(messages: Column) -> Column:
    """Messages as one training text, each between its role and an end mark."""
    return F.array_join(F.transform(messages, lambda m: F.concat(
        F.lit("<|"), m["role"], F.lit("|>\n"), m["content"], F.lit("<|end|>\n"))), "")


def conversations(messages: DataFrame, id_col: str = "message_id", scope_col: str | None = None,
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conversation_id, part, messages, chat``: what was said, in reply order and without quotes.

    Ids must rise with time; a message never answers a later one.  Quotes are looked up within
    ``scope_col`` if given, such as a mailing list.  A passage said several times counts as the
    first message's.  ``conversation_id`` is the id of the first message; each element of
    ``messages`` has its id, role, content, the message it answers and how deep it lies.  Messages
    without text or id are left out; a null role becomes ``user``.
    """
    id_type = messages.schema[id_col].dataType.simpleString()
    rows = messages.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(scope_col).cast("string") if scope_col else F.lit("")).alias("scope"),
        F.coalesce(F.col(role_col), F.lit("user")).alias("role"), F.col(text_col).alias("text"))
    parsed = cut_lineage(_parsed(rows.withColumn("scope", F.coalesce("scope", F.lit(""))), id_type))
    answers = cut_lineage(_answers(parsed))
    said = parsed.select("id", "role", F.col("body").alias("content")).join(answers, "id", "left").join(
        _first_messages(answers), "id", "left")
    turns = _numbered(said.select(F.coalesce("first", "id").alias("conversation_id"), "id", "role", "content",
                                  F.col("parent").alias("answers"), F.coalesce("depth", F.lit(0)).alias("depth")))
    message = F.struct("position", "id", "role", "content", "answers", "depth")
    parts = turns.groupBy("conversation_id", F.floor(F.col("position") / MESSAGES_PER_PART).alias("part")).agg(
        F.sort_array(F.collect_list(message)).alias("messages"))
    return parts.select("conversation_id", "part", "messages", chat_text(F.col("messages")).alias("chat"))
