"""Arrays over the bytes of a batch of texts: words, word hashes and substring hashes.

A batch of texts is handled as one byte array with document offsets, so that numpy
works on millions of bytes at a time. Hashes are polynomials modulo 2**64 over a fixed
random value per byte, finished by a mixing step; they depend on content alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        steps = np.full(max(length, SLICE_BYTES + (SLICE_BYTES >> 2)), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.multiply.accumulate(steps)
    return table


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of about ``size`` bytes of text, whole rows each.

    After each piece Arrow gives back the memory it no longer uses: a worker process serves
    one task after another and would keep it for all of them.
    """
    pool = pa.default_memory_pool()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            pool.release_unused()
            start = stop


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offsets of each text in them.
    A null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of non-separator bytes; no word crosses texts."""
    inside = ~separator[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    starts[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial over the bytes; ``span_hash`` reads any substring's hash from it."""
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=running[1:])
    return running


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the substrings ``[start, end)``: equal bytes give equal hashes."""
    return mix((running[ends] - running[starts]) * _power_table(_INVERSE, len(running))[starts])


def word_counts_by_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Offsets into the word arrays at which each text's words begin."""
    return np.searchsorted(starts, offsets)
