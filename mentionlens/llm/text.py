"""Splitting Arrow columns of text into words, many rows at a time.

The functions work on the UTF-8 bytes of a whole slice of rows with numpy, so
that Python does no work per word.  Callers look at each distinct word once and
map the result back with the codes.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once; a longer text is a slice of its own.
SLICE_BYTES = 8_000_000

#: White space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_SOLID = np.ones(256, bool)
_SOLID[list(SPACES)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Pieces(NamedTuple):
    """The consecutive pieces (words) of some rows: ``distinct[codes[i]]`` is piece i."""

    distinct: pa.Array
    codes: np.ndarray
    #: Row r holds the pieces from ``starts[r]`` to ``starts[r + 1]``.
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """The row of each piece."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows in one array, and where each row starts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def cut(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> Pieces:
    """Cut ``data`` before each position in ``starts``; ``rows`` are where the rows start."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return Pieces(coded.dictionary, codes, np.searchsorted(starts, rows))


def split_words(texts: pa.Array, lower: bool = False) -> Pieces:
    """The words of each row: runs of bytes without white space; ``lower`` folds A-Z."""
    data, rows = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    solid = _SOLID[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    begins = rows[:-1][rows[:-1] < len(data)]
    first[begins] |= solid[begins]
    kept = np.zeros(len(data) + 1, np.int32 if len(data) < 2**31 else np.int64)  # position once the white space is gone
    np.cumsum(solid, dtype=kept.dtype, out=kept[1:])
    return cut(data[solid], kept[np.flatnonzero(first)], kept[rows])


def slices(batch: pa.RecordBatch, ends: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices of at most ``most``, or one row; ``ends`` is the running size of its rows."""
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def byte_slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into consecutive slices of at most ``most`` bytes of text, or one row."""
    for batch in batches:
        if batch.num_rows:
            yield from slices(batch, text_bytes(batch.column(column))[1][1:], most)


def frees_memory(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Make a function for ``mapInArrow`` return its free memory to the system when it ends.

    Python workers wait for further tasks.  Otherwise each of them would hold on to
    what its largest task needed, beside those that work.
    """

    @functools.wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):  # not every C library has it
            trim(0)

    return run


def widened(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` followed by further columns, given as a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])
