"""Texts as arrays of word numbers, so that a task counts words and phrases with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are numbered in slices of about this many bytes, which bounds a task's memory; a longer
#: text is a slice of its own.
SLICE_BYTES = 8_000_000

#: Letters A to Z and everything outside ASCII; they are the words of most scripts.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def byte_table(blanks: bytes, breaks: bytes = b"") -> bytes:
    """What :func:`number_words` makes of each byte: A-Z in lower case, ``blanks`` as spaces, ``breaks`` as full stops.

    One of the two has to hold the full stop, which is kept for breaks.
    """
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for byte in blanks:
        table[byte] = 32
    for byte in breaks:
        table[byte] = 46
    return bytes(table)


def slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``SLICE_BYTES`` of the binary column ``text``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        bounds = np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1
        for start, end in zip([0, *bounds], [*bounds, batch.num_rows]):
            if end > start:
                yield batch.slice(start, end - start)


def number_words(texts: pa.Array, table: bytes) -> tuple[np.ndarray, pa.Array]:
    """``codes, words``: the place in ``words`` of every word of all texts.

    Code 0 stands before each text and wherever a text has a break.
    """
    marked = [b" . "]
    for text in texts:
        marked += [text.as_py().translate(table).replace(b".", b" . ") if text.is_valid else b"", b" . "]
    found = pa.array(b"".join(marked[:-1]).split(), pa.binary()).dictionary_encode()
    return found.indices.to_numpy().astype(np.int64), found.dictionary


def merge(*parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``numbers, example``: equal rows of the columns ``parts`` get equal numbers from 0, and one row of each."""
    key = parts[0]
    for part in parts[1:]:
        key = pd.factorize(key)[0] * (int(part.max(initial=0)) + 1) + part
    numbers, distinct = pd.factorize(key)
    example = np.empty(len(distinct), np.int64)
    example[numbers] = np.arange(len(numbers))
    return numbers, example
