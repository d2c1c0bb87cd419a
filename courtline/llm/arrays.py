"""Views of Arrow columns as numpy arrays, for operators that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
#: A random odd-looking value per byte; white space (tab to carriage return, space) counts nothing.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[[9, 10, 11, 12, 13, 32]] = 0
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in order, and the n + 1 offsets of each text's words.

    Words are runs without ASCII white space; A to Z count as lower case.
    """
    value = BYTE_VALUES[data]
    begins = value != 0
    begins[1:] &= value[:-1] == 0
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = value[heads] != 0
    start = np.flatnonzero(begins)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    spans = np.diff(np.append(start, len(data)))
    powers = np.cumprod(np.full(int(spans.max()), STEP, np.uint64))
    place = np.arange(start[0], len(data)) - np.repeat(start, spans)
    return mix(np.add.reduceat(value[start[0] :] * powers[place], start - start[0])), np.searchsorted(start, offsets)


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column back to back, and the n + 1 offsets of its rows.

    A null counts as an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that work arrays stay small."""
    for batch in batches:
        _, offsets = utf8_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last
