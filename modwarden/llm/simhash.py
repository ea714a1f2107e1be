"""Near-duplicate documents by SimHash.

A fingerprint is embedded as the bit counts of its 32 two-bit segments, each count written in
unary (0, 1, 2 -> 00, 01, 11), so that the Manhattan distance of two embeddings is the number of
differing bits of the two codes.  That distance never exceeds the fingerprints' Hamming distance.
The 32 coordinates are dealt into ``distance + 3`` blocks: a Manhattan distance of at most
``distance`` leaves three blocks untouched, so near fingerprints share a grid cell in at least one
choice of three blocks.  Cells are joined with themselves, candidates outside the Manhattan range
fall away, and the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.llm.graph import connected_components, spanning_forest
from modwarden.session import cut_lineage

LOW_BITS = 0x5555555555555555  # the lower bit of each two-bit segment
SHINGLES_AT_ONCE = 1 << 16
#: Members of a grid cell compared at once; fuller cells are dealt out as pairs of blocks.
CELL_BLOCK = 2048


def simhash(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of ``text``, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, SHINGLES_AT_ONCE):
        k = min(n, i + SHINGLES_AT_ONCE)
        last = ends[min(i + shingle_words, len(words)) - 1:][:k - i]
        hashes = np.fromiter(
            (digest(joined[s:e], seed) for s, e in zip(starts[i:k].tolist(), last.tolist())), ">u8", k - i)
        bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits``: the SimHash of every whole text as a signed long.

    Only A-Z are lower-cased; words are split at ASCII white space.  Null, empty and blank
    texts get 0.  One row per input row, whatever the ids.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(run, f"doc_id {kind}, bits long")


def embed(bits: np.ndarray) -> np.ndarray:
    """Bit counts of the two-bit segments, in unary."""
    low, upper = bits & LOW_BITS, (bits >> np.uint64(1)) & LOW_BITS
    return ((low & upper) << np.uint64(1)) | low | upper


def _cell_masks(distance: int) -> list[int]:
    """Which coordinates each kind of grid cell is made of."""
    blocks = [sum(3 << (2 * s) for s in range(b, 32, distance + 3)) for b in range(distance + 3)]
    return [sum(kept) for kept in combinations(blocks, 3)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near(cells: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning edges, as positions, of the near fingerprints that share a cell; ``cells`` is sorted."""
    codes, n = embed(bits), len(cells)
    left = right = at = np.arange(0)
    at, step = np.arange(n), 1
    while len(at):
        at = at[at + step < n]
        at = at[cells[at] == cells[at + step]]
        near = at[np.bitwise_count(codes[at] ^ codes[at + step]) <= distance]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= distance]
        left, right = np.concatenate((left, near)), np.concatenate((right, near + step))
        if len(left) > 4 * n:
            left, right = spanning_forest(n, left, right)
        step += 1
    return spanning_forest(n, left, right)


def _link_cells(distance: int):
    """Near fingerprints of a partition sorted by cell; a cell may run over several batches."""
    def link(cells, bits):
        left, right = _near(cells, bits.view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(bits[left]), pa.array(bits[right])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = bits = np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate((cells, batch.column(0).to_numpy()))
            bits = np.concatenate((bits, batch.column(1).to_numpy()))
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if whole:
                yield link(cells[:whole], bits[:whole])
                cells, bits = cells[whole:], bits[whole:]
        yield link(cells, bits)

    return run


def _grid(prints: DataFrame, distance: int) -> DataFrame:
    """``cell, bits``: every fingerprint in each grid cell it belongs to, crowded cells dealt out as pairs of blocks."""
    low, upper = F.expr(f"bits & {LOW_BITS}L"), F.expr(f"shiftrightunsigned(bits, 1) & {LOW_BITS}L")
    code = F.shiftleft(low.bitwiseAND(upper), 1).bitwiseOR(low).bitwiseOR(upper)
    keys = [F.xxhash64(F.lit(i), code.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(_cell_masks(distance))]
    cells = prints.select("bits", F.explode(F.array(*keys)).alias("cell"))
    crowded = cells.groupBy("cell").count().where(F.col("count") > CELL_BLOCK).select(
        "cell", F.ceil(F.col("count") / CELL_BLOCK).cast("int").alias("parts"))
    own = F.expr("cast(pmod(xxhash64(bits), parts) as int)")
    dealt = F.when(F.col("parts").isNull(), F.array("cell")).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other))))
    return cells.join(crowded, "cell", "left").select(F.explode(dealt).alias("cell"), "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, bits, component_id`` for every document.

    Fingerprints that differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest id reachable over links.  Equal fingerprints are compared once, as one row.  An
    empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    prints = cut_lineage(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    links = _grid(prints, distance).repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _link_cells(distance), "a long, b long")
    roots = connected_components(links)
    grouped = prints.join(roots, prints.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    lowest = cut_lineage(grouped.groupBy("root").agg(F.min("first_id").alias("component_id")))
    components = cut_lineage(grouped.join(lowest, "root").select("bits", "component_id"))
    return marked.join(components, "bits").select("doc_id", "bits", "component_id")
