"""N-best segmentation of texts into the scored pieces of a SentencePiece vocabulary, and back.

A forward Viterbi pass finds the best score of every prefix.  A search from the end then walks
backwards; what remains before a position is known exactly from the forward pass, so A* meets whole
segmentations in order of their score.  No piece goes on from other characters to a space, nor spans
a line feed or the end of a word before a comma or stop, so texts are cut there.  Each distinct word,
with all spaces before it, is searched once, and the N best of a text follow from its words.
"""

from __future__ import annotations

import heapq
import re
from bisect import insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
#: Characters of distinct words whose segmentations a worker process remembers before it starts afresh.
REMEMBERED = 4_000_000
#: A character without a piece is spelt in bytes, each at the lowest score of any piece less this.
BYTE_PENALTY = 10.0
#: Where a segmentation differs from the best: the place of the first id, how many go, and what comes instead.
CHANGE = StructType([StructField("at", IntegerType()), StructField("count", IntegerType()),
                     StructField("ids", ArrayType(IntegerType()))])
ARROW_CHANGE = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])


@cache
def piece_texts(model_file: str) -> list[bytes]:
    """What each id of a vocabulary stands for; all that decoding needs."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def text(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:5], 16)])
        if model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            return b""
        return model.id_to_piece(i).replace(SPACE, " ").encode()

    return [text(i) for i in range(model.vocab_size())]


def joined_pieces(texts: list[bytes], ids: np.ndarray) -> str:
    """The text of a segmentation, without the space put before its first word."""
    data = b"".join([texts[i] for i in ids.tolist()])
    return data[data.startswith(b" "):].decode("utf-8", "replace")


class Segmenter:
    """The ``best`` highest-scoring segmentations of words and texts."""

    def __init__(self, model_file: str, best: int = 3):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.best, self.bytes, self.pieces = best, {}, {}
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE not in piece.lstrip(SPACE) and "\n" not in piece:
                    self.pieces[piece] = (i, model.get_score(i))
        # a tree of characters: what ends at each node, if a piece does, and the nodes after it
        self.tree: dict[str, tuple] = {}
        for piece in sorted(self.pieces):  # a beginning comes before what goes on from it
            i, score = self.pieces[piece]
            nodes = self.tree
            for k, char in enumerate(piece, 1):
                if char not in nodes:
                    nodes[char] = ((i,), score, {}) if k == len(piece) else (None, 0.0, {})
                nodes = nodes[char][2]
        self.byte_score = min(score for _, score in self.pieces.values()) - BYTE_PENALTY
        # marks that no piece has right after a letter: a word can be cut there, as at a space
        after_letter = {b for piece in self.pieces for a, b in zip(piece, piece[1:]) if a.isalpha()}
        marks = "".join(re.escape(c) for c in ".,;:!?" if c not in after_letter)
        self.cut = re.compile(rf"[{marks}](?<=[^\W\d_].)" if marks else "(?!)")
        self._forget()

    def _forget(self) -> None:
        self.held = 0
        self.rows: dict[str, int] = {}
        self.names: list[str] = []
        self.ids: list[bytes] = []
        self.firsts: list[float] = []
        self.gaps: list[float] = []  # from the best score to the next

    def word(self, word: str) -> list[tuple[float, list[int]]]:
        """Score and ids of the best segmentations of ``word``, the best first."""
        n = len(word)
        ends: list[list[tuple[int, float, tuple[int, ...]]]] = [[] for _ in range(n + 1)]
        forward = [0.0] + [-np.inf] * n
        for start in range(n):
            before, nodes = forward[start], self.tree
            for end in range(start, n):
                if (node := nodes.get(word[end])) is None:
                    break
                ids, score, nodes = node
                if ids:
                    ends[end + 1].append((start, score, ids))
                    if before + score > forward[end + 1]:
                        forward[end + 1] = before + score
            if word[start] not in self.pieces:
                spelt = tuple(self.bytes[b] for b in word[start].encode())
                score = len(spelt) * self.byte_score
                ends[start + 1].append((start, score, spelt))
                forward[start + 1] = max(forward[start + 1], forward[start] + score)
        # entries, best last: priority, order of arrival, position, score of what follows it, its pieces;
        # each stands for a whole segmentation that no other does, so only as many as are wanted stay;
        # of equal priorities the latest goes first, so that ties lead straight to the front
        queue, arrived, out = [(forward[n], 0, n, 0.0, None)], 0, []
        while queue:
            _, _, at, behind, path = queue.pop()
            if not at:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                out.append((behind, ids))
            wanted = self.best - len(out)
            for start, score, ids in ends[at]:
                after = score + behind
                priority = forward[start] + after
                if len(queue) < wanted or priority >= queue[0][0]:
                    arrived += 1
                    insort(queue, (priority, arrived, start, after, (ids, path)))
                    if len(queue) > wanted:
                        del queue[0]
        return out

    def _row(self, word: str) -> int:
        """Remember the best segmentation of ``word``, its score, and how much the next one loses.

        That takes the forward pass alone; most words of a text never need their other segmentations.
        Of equally good ones, that with the longest last piece is the best.
        """
        n = len(word)
        first, second = [0.0] + [-np.inf] * n, [-np.inf] * (n + 1)
        back: list[tuple] = [()] * (n + 1)

        for start in range(n):
            nodes, lead, runner_up = self.tree, first[start], second[start]
            for end in range(start + 1, n + 1):
                if (node := nodes.get(word[end - 1])) is None:
                    break
                ids, score, nodes = node
                if ids:
                    found = lead + score
                    if found > first[end]:
                        second[end] = max(first[end], runner_up + score)
                        first[end], back[end] = found, (start, ids)
                    elif found > second[end]:
                        second[end] = found
            if word[start] not in self.pieces:
                spelt = tuple(self.bytes[b] for b in word[start].encode())
                score = len(spelt) * self.byte_score
                found = lead + score
                if found > first[start + 1]:
                    second[start + 1] = max(first[start + 1], runner_up + score)
                    first[start + 1], back[start + 1] = found, (start, spelt)
                elif found > second[start + 1]:
                    second[start + 1] = found
        ids, at = [], n
        while at:
            at, piece = back[at]
            ids += piece[::-1]
        self.names.append(word)
        self.ids.append(np.array(ids[::-1], "<i4").tobytes())
        self.firsts.append(first[n])
        self.gaps.append(first[n] - second[n])
        row = self.rows[word] = len(self.ids) - 1
        self.held += n
        return row

    def _ways(self, row: int) -> list[tuple[float, list[int]]]:
        """What each of the best segmentations of a remembered word loses against the first, and its ids."""
        best = np.frombuffer(self.ids[row], "<i4").tolist()
        others = [(max(self.firsts[row] - score, 0.0), ids) for score, ids in self.word(self.names[row]) if ids != best]
        return [(0.0, best), *others[:self.best - 1]]

    def text(self, text: str) -> tuple[bytes, list[float], list[list[tuple[int, int, list[int]]]]]:
        """Ids of the best segmentation, as little-endian 32-bit bytes, the scores of the best ones, and
        how each after the first differs from it, as in ``CHANGE``."""
        if not text:
            return b"", [0.0], []
        if self.held > REMEMBERED:
            self._forget()
        spaced = SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")
        for _ in range(2):  # matches don't overlap, so every other gap in a run of spaces is left at first
            spaced = spaced.replace(f"{SPACE} {SPACE}", SPACE + SPACE)
        words = self.cut.sub(r" \g<0>", spaced).split(" ")
        rows = [self.rows[w] if w in self.rows else self._row(w) for w in words if w]
        total = sum(map(self.firsts.__getitem__, rows))
        # only the words with the least to lose can differ in one of the best segmentations
        yielding = heapq.nsmallest(self.best - 1, rows, key=self.gaps.__getitem__)
        choices = [self._ways(r) for r in yielding]
        ways: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for j, choice in enumerate(choices):
            ways = sorted((loss + more, (*chosen, (j, k)) if k else chosen)
                          for loss, chosen in ways for k, (more, _) in enumerate(choice))[:self.best]
        parts = [self.ids[r] for r in rows]
        places: dict[int, int] = {}
        for j in sorted({j for _, chosen in ways for j, _ in chosen}):
            before = [places[i] for i in places if yielding[i] == yielding[j]]
            places[j] = rows.index(yielding[j], max(before, default=-1) + 1)
        starts = {j: sum(map(len, parts[:place])) // 4 for j, place in places.items()}
        changes = [sorted((starts[j], len(parts[places[j]]) // 4, choices[j][k][1]) for j, k in chosen)
                   for _, chosen in ways[1:]]
        return b"".join(parts), [total - loss for loss, _ in ways], changes


@cache
def shared_segmenter(model_file: str, best: int = 3) -> Segmenter:
    """One segmenter per worker process, so that its tasks share what it remembers."""
    return Segmenter(model_file, best)


def _added(docs: DataFrame, source: str, kept: list[str], fields: list[StructField], convert) -> DataFrame:
    at, names = len(kept), [*kept, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_column = convert()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *of_column(batch.column(at))], names)

    return docs.select(*kept, F.col(source).alias("_source")).mapInArrow(
        run, StructType([docs.schema[c] for c in kept] + fields))


def encode(docs: DataFrame, model_file: str, best: int = 3, text_col: str = "text",
           ids_out: str = "ids", scores_out: str = "scores", others_out: str = "others",
           decoded_out: str | None = None) -> DataFrame:
    """``docs`` with the ``best`` best segmentations: the ids of the first, the scores of all, and where
    each of the others differs from the first.  :func:`segmentations` gives the ids of all.

    An empty text has no ids and one score, 0; a null text gives nulls.  Columns named like an
    output are replaced.  ``decoded_out`` names one more column for the text that the ids give back;
    a worker that decodes what it has just encoded needs the memory of one.
    """
    def convert():
        segmenter = shared_segmenter(model_file, best)

        def of_column(texts: pa.Array) -> list[pa.Array]:
            found = [segmenter.text(t) if t is not None else None for t in texts.to_pylist()]
            missing = np.array([f is None for f in found] + [False])
            ends = np.cumsum([0] + [len(f[0]) // 4 if f else 0 for f in found]).astype(np.int32)
            values = np.frombuffer(b"".join(f[0] for f in found if f), "<i4")
            texts = piece_texts(model_file) if decoded_out else []
            decoded = [pa.array([f and joined_pieces(texts, np.frombuffer(f[0], "<i4")) for f in found], pa.string())] if decoded_out else []
            return [pa.ListArray.from_arrays(pa.array(ends, mask=missing), pa.array(values)),
                    pa.array([f and f[1] for f in found], pa.list_(pa.float64())),
                    pa.array([f and [[dict(zip(CHANGE.names, c)) for c in changes] for changes in f[2]] for f in found],
                             pa.list_(pa.list_(ARROW_CHANGE))), *decoded]

        return of_column

    kept = [c for c in docs.columns if c not in (ids_out, scores_out, others_out, decoded_out)]
    return _added(docs, text_col, kept, [StructField(ids_out, ArrayType(IntegerType())),
                                         StructField(scores_out, ArrayType(DoubleType())),
                                         StructField(others_out, ArrayType(ArrayType(CHANGE))),
                                         *([StructField(decoded_out, StringType())] if decoded_out else [])], convert)


def segmentations(ids: Column, others: Column) -> Column:
    """``array<array<int>>``: the ids of every segmentation that :func:`encode` found, the best first."""
    def changed(changes: Column) -> Column:
        def part(k: Column) -> Column:
            last, change = F.get(changes, k - 1), F.get(changes, k)
            start = F.coalesce(last["at"] + last["count"], F.lit(0))
            kept = F.slice(ids, start + 1, F.coalesce(change["at"], F.size(ids)) - start)
            return F.concat(kept, F.coalesce(change["ids"], F.array().cast("array<int>")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(changes)), part))

    return F.concat(F.array(ids), F.transform(others, changed))


def decode(encoded: DataFrame, model_file: str, ids_col: str = "ids", text_out: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids; null ids give null.

    Texts come back as they were, but for the mark U+2581, which stands for a space.
    """
    def convert():
        texts = piece_texts(model_file)
        return lambda ids: [pa.array([joined_pieces(texts, i.values.to_numpy()) if i.is_valid else None for i in ids],
                                     pa.string())]

    kept = [c for c in encoded.columns if c != text_out]
    return _added(encoded, ids_col, kept, [StructField(text_out, StringType())], convert)
