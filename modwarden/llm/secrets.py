"""Secrets in texts: strict patterns, and whatever else follows a credential's name and is hard to guess.

Assignments to well-known names, access keys and long hexadecimal strings always count.  Other
values after words such as "passphrase:" count if guessing them takes long.  What can be guessed
is read off the texts themselves: the more often a word occurs in them, the sooner it is tried.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice, takewhile
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.llm import guessing
from modwarden.llm.divergence import count_terms
from modwarden.session import cut_lineage

KINDS = ("assign", "access", "hex")
ADDED = "value"
#: A value after a credential's name is a secret if it takes 2 to this power guesses, about 100 million.
LEAST_BITS = 26.6

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{32,}")
PASSWORD = "pass(?:word|wd|phrase|code)?|pwd"
OTHER = r"secret|token|(?:access|private|secret|api|encryption)?[\x20_-]?key|credentials?|auth(?:orization)?|bearer|login|pin"
VALUE = re.compile(rf"""(?<![A-Za-z])(?:(?:{PASSWORD})\x20{{1,3}}is\x20{{1,3}}|(?:{PASSWORD}|{OTHER})["']?\x20{{0,3}}[:=]>?\x20{{0,3}})"""
                   r"""["']?([^\s"'<>,;]*[^\s"'<>,;.:!?)\]}])""", re.A | re.I)
#: A text without any of these holds no credential's name.
STEMS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "login", "pin")

SPANS = "array<struct<start:int,kind:int,end:int>>"
VALUES = "array<struct<start:int,end:int,value:string,free:boolean>>"


def names_credential(text: str) -> bool:
    low = text.lower()
    return any(stem in low for stem in STEMS)


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the strict patterns' matches by start, then kind; one that is too short is dropped."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if names_credential(text) else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def named_values(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str, bool]]:
    """``(start, end, value, free)`` of what follows a credential's name; ``free`` if it touches no span of ``taken``."""
    found, passed = [], 0
    for m in VALUE.finditer(text) if names_credential(text) else ():
        start, end = m.span(1)
        while passed < len(taken) and taken[passed][2] <= start:
            passed += 1
        near = takewhile(lambda span: span[0] < end, islice(taken, passed, None))
        found.append((start, end, m[1], all(span[2] <= start for span in near)))
    return found


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    value = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("free", pa.bool_())]))
    as_dicts = lambda rows, names: [dict(zip(names, row)) for row in rows]
    for batch in batches:
        strict, named = [], []
        for text in batch["text"]:
            text = text.as_py()
            spans = strict_spans(text)
            strict.append(as_dicts(spans, ("start", "kind", "end")))
            named.append(as_dicts(named_values(text, spans), ("start", "end", "value", "free")))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(strict, span), pa.array(named, value)], ["doc_id", "strict", "named"])


def _fragments(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for value in frame["value"]:
            yield pd.DataFrame({"value": value, "term": sorted(guessing.fragments(value))}, dtype="str")


def _guess(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        bits = [guessing.guess_bits(value, dict(zip(terms, costs))) for value, terms, costs in zip(frame["value"], frame["terms"], frame["costs"])]
        yield pd.DataFrame({"value": frame["value"], "bits": bits})


def guess_costs(values: DataFrame, texts: DataFrame) -> DataFrame:
    """``value, bits`` for every distinct value: the guesses it takes for one who knows the words of ``texts``.

    ``values`` holds every occurrence, since a value in a text must not make itself a known word.
    """
    nowhere = F.lit("")
    counts = count_terms(texts.select(nowhere.alias("lang"), nowhere.alias("source"), "text")).select("term", "n")
    own = count_terms(values.select(nowhere.alias("lang"), nowhere.alias("source"), F.col("value").alias("text"))).select("term", -F.col("n"))
    known = cut_lineage(counts.unionByName(own.toDF("term", "n")).groupBy("term").agg(F.sum("n").alias("n")).where("n > 0"))
    total = known.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]
    distinct = cut_lineage(values.select("value").distinct())
    parts = (distinct.mapInPandas(_fragments, "value string, term string").join(known, "term")
             .groupBy("value").agg(F.collect_list("term").alias("terms"), F.collect_list(F.lit(log2(total)) - F.log2("n")).alias("costs")))
    empty = lambda c, kind: F.coalesce(c, F.array().cast(f"array<{kind}>")).alias(c)
    return distinct.join(parts, "value", "left").select("value", empty("terms", "string"), empty("costs", "double")).mapInPandas(
        _guess, "value string, bits double")


def find_secrets(docs: DataFrame, least_bits: float = LEAST_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans, credentials`` for every document.

    ``spans`` has ``start, kind, end`` of each secret by start, then kind.  Kinds 0 to 2 are the
    strict ones of ``KINDS``; 3 is a value that is hard to guess and touches none of them.
    ``credentials`` has ``start, end, bits`` of every value after a credential's name, those of the
    strict kinds included: how hard each is to guess tells keys from placeholders.  Places count
    code points, the end is exclusive.  A null text is empty and has no spans.  Rows that share an
    id or a text are searched one by one; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = cut_lineage(texts.mapInArrow(_scan, f"doc_id {id_type}, strict {SPANS}, named {VALUES}"))
    # the rows are stored by now, so their numbers stay the same
    rows = found.withColumn("row", F.monotonically_increasing_id())
    values = rows.select("row", F.explode("named").alias("v")).select("row", "v.*")
    costs = cut_lineage(guess_costs(values, texts))
    secret = F.col("free") & (F.col("bits") >= least_bits)
    span = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")
    rated = values.join(costs, "value").groupBy("row").agg(
        F.collect_list(F.when(secret, span)).alias("added"), F.collect_list(F.struct("start", "end", "bits")).alias("credentials"))
    none = F.array().cast("array<struct<start:int,end:int,bits:double>>")
    return rows.join(rated, "row", "left").select(
        "doc_id", F.when(F.col("added").isNull(), F.col("strict")).otherwise(F.array_sort(F.concat("strict", "added"))).alias("spans"),
        F.coalesce(F.array_sort("credentials"), none).alias("credentials"))
