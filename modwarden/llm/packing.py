"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents become pieces of at most ``capacity`` tokens.  Each partition packs its pieces best
fit, longest first.  Sequences that are nearly full are final; the others travel on as single
items that keep their contents, and fewer partitions pack them again, until the last round fits
one partition or stops helping.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.session import cut_lineage

#: A sequence with at most this share of its tokens free is not packed again.
NEARLY_FULL = 0.002
#: Items that one task packs in a round.
ITEMS_PER_TASK = 100_000
#: Distinct words whose ids a worker keeps before it starts afresh.
KEPT_WORDS = 1_000_000
SEQUENCES_AT_ONCE = 2000

PIECES = "piece int, start long, length long, ids_crc32 long"
MEMBER = "struct<doc_id:{id},piece:int,start:long,length:long,ids_crc32:long>"


class WordIds:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, by a vocabulary that drops white space.

    White space always ends a token in such a vocabulary, so every word between ASCII white
    space is encoded once and remembered.  Words of letters, and their final stop or comma, are
    looked up apart and encoded many at a time, since each is a whole run of the vocabulary's
    splitter and ends in a token that carries the end-of-word mark.
    """

    PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_runs(self, runs: list[str]) -> None:
        for i in range(0, len(runs), 256):
            some = runs[i:i + 256]
            ids = self._encode([" ".join(some)])[0]
            parts = np.split(ids, np.flatnonzero(self.ends[ids]) + 1)[:-1]
            if len(parts) != len(some):  # a run that the vocabulary's splitter cuts otherwise
                parts = self._encode(some)
            self.runs.update((r, p.tobytes()) for r, p in zip(some, parts))

    def _learn(self, words: set[bytes]) -> None:
        plain, other = [], []
        for raw in words:
            word = raw.decode("utf-8", "replace")
            run, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            # lower-casing İ leaves a mark that is no letter, where the splitter cuts
            if self.PLAIN.fullmatch(run) and run.lower().isalpha():
                plain.append((raw, run.lower(), mark))
            else:
                other.append((raw, word))
        self._learn_runs([*{r for _, run, mark in plain for r in (run, mark) if r and r not in self.runs}])
        for raw, run, mark in plain:
            self.words[raw] = self.runs[run] + (self.runs[mark] if mark else b"")
        self.words.update((raw, ids.tobytes()) for (raw, _), ids in zip(other, self._encode([w for _, w in other])))

    def of(self, text: bytes) -> bytes:
        words = text.split()
        try:
            return b"".join([self.words[w] for w in words])
        except KeyError:
            if len(self.words) > KEPT_WORDS:
                self.words.clear()
                self.runs.clear()
            self._learn({w for w in words if w not in self.words})
            return b"".join([self.words[w] for w in words])


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each text's ids and ``end_id``, cut only where
    they exceed ``capacity``.  A null text is an empty one and gives one piece that holds ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(tokenizer_path)
        for batch in batches:
            rows, cut = [], []
            for row, text in enumerate(batch.column(1)):
                ids = ids_of.of(text.as_py() or b"") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append(row)
                    cut.append((k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(cut, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                 *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, f"doc_id {kind}, {PIECES}")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence: longest first, each into the fullest sequence it fits."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free tokens
    free = 0  # bit f is set if a sequence has f free tokens
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = free >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(i)
        room -= lengths[i]
        open_bins[room].append(chosen)
        free |= 1 << room
    return bins


def _pack_partition(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            items = pa.Table.from_batches(held)
            members = items.column("members").combine_chunks()
            bins = best_fit(items.column("total").to_pylist(), capacity)
            starts = members.offsets.to_numpy()
            counts = np.diff(starts)
            order = np.fromiter((i for b in bins for i in b), np.int64)
            each = counts[order]
            take = np.repeat(starts[order] - (np.cumsum(each) - each), each) + np.arange(each.sum())
            bounds = np.concatenate(([0], np.cumsum([int(counts[b].sum()) for b in bins])))
            totals = items.column("total").to_numpy()
            for at in range(0, len(bins), SEQUENCES_AT_ONCE):
                here = bounds[at:at + SEQUENCES_AT_ONCE + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(totals[b].sum()) for b in bins[at:at + SEQUENCES_AT_ONCE]], pa.int64()),
                     pa.ListArray.from_arrays(pa.array((here - here[0]).astype(np.int32)),
                                              members.values.take(pa.array(take[here[0]:here[-1]])))],
                    ["total", "members"])

    return run


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per member, with the tokens before it in its sequence."""
    for batch in batches:
        members = batch.column(1)
        starts = members.offsets.to_numpy()
        rows = members.flatten()
        lengths = rows.field("length").to_numpy()
        before = np.cumsum(lengths) - lengths
        counts = np.diff(starts)
        firsts = np.repeat(starts[:-1] - starts[0], counts)
        ids = np.repeat(batch.column(0).to_numpy(), counts)
        yield pa.RecordBatch.from_arrays(
            [*rows.flatten(), pa.array(ids), pa.array(before - before[firsts])],
            ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def pack(parts: DataFrame, capacity: int = 2048) -> DataFrame:
    """The rows of :func:`pieces` with ``sequence_id`` and ``offset``, their place in a sequence.

    Every piece is placed once and the offsets of a sequence leave no gap.  An empty table
    gives an empty result.
    """
    kind = parts.schema["doc_id"].dataType.simpleString()
    items = cut_lineage(parts).select(F.col("length").alias("total"), F.array(F.struct(
        "doc_id", "piece", "start", "length", "ids_crc32")).alias("members"))
    full = F.col("total") >= capacity * (1 - NEARLY_FULL)
    sequences, rest, before = items.where(full), items.where(~full), None
    while left := rest.count():
        tasks = -(-left // ITEMS_PER_TASK)
        packed = cut_lineage(rest.repartition(tasks).mapInArrow(
            _pack_partition(capacity), f"total long, members array<{MEMBER.format(id=kind)}>"))
        sequences, rest = sequences.unionByName(packed.where(full)), packed.where(~full)
        if tasks == 1 or before is not None and left > 0.99 * before:
            break  # one task has seen all that was open, or what is open no longer fits together
        before = left
    numbered = sequences.unionByName(rest).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return numbered.mapInArrow(_place, f"doc_id {kind}, {PIECES}, sequence_id long, offset long")
