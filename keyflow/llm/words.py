"""Column expressions and batch helpers that split whole texts into words, shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
# Everything in ASCII that is neither a digit nor a lower-case letter; what is outside ASCII belongs to words.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; null gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def _byte_table(separator) -> np.ndarray:
    """Map each byte to its lower case (A-Z) or, where ``separator`` holds, to a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for b in range(128):
        if separator(table[b]):
            table[b] = 32
    return table


LOWERED = _byte_table(lambda b: b == 32 or 9 <= b <= 13)
# White space becomes a space and everything else stays.
SPACED = np.where(LOWERED == 32, np.uint8(32), np.arange(256, dtype=np.uint8))
ALPHANUMERIC = _byte_table(lambda b: not (48 <= b <= 57 or 97 <= b <= 122))


def pieces(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each piece holds about ``max_bytes`` of ``column``, and one row at least."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        marks = np.cumsum(sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a whole column as one array, and where each text starts (null: empty)."""
    column = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def coded_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split a column of texts into words after mapping its bytes by ``table``.

    Returns how many words each text has, the dictionary code of every word in
    order, and the dictionary of words.
    """
    data, offsets = text_bytes(texts)
    mapped = pa.Array.from_buffers(pa.large_binary(), len(texts),
                                   [None, pa.py_buffer(offsets.copy()), pa.py_buffer(table[data])]).view(pa.large_string())
    lists = pc.ascii_split_whitespace(mapped)
    ends = np.asarray(lists.offsets)
    flat = lists.flatten()
    real = np.asarray(pc.greater(pc.binary_length(flat), 0).cast(pa.uint8()))
    before = np.concatenate([[0], np.cumsum(real, dtype=np.int64)])
    words = flat.filter(pa.array(real.astype(bool))).dictionary_encode()
    return np.diff(before[ends - ends[0]]), np.asarray(words.indices), words.dictionary
