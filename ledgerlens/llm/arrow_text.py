"""Vectorised reading of text columns inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.functions.shipping import ship_by_value

ship_by_value(__name__)

# Bytes of text worked on at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 4096

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of runs of consecutive rows: (first row, bytes, offsets); null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1)
        last = min(last, row + CHUNK_ROWS, len(column))
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, every input bit reaching every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words before each row and at the end."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = inside[heads]
    starts = np.flatnonzero(starts)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), before
    lengths = np.diff(starts, append=len(data))
    place = np.arange(int(starts[0]), len(data)) - np.repeat(starts, lengths)
    codes = BYTE_CODES[LOWER[data[starts[0] :]]] * powers(0x9E3779B97F4A7C15, int(lengths.max()) + 1)[place]
    codes[~inside[starts[0] :]] = 0
    return mix64(np.add.reduceat(codes, starts - starts[0])), before


def shingle_sets(column: pa.Array, words: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """For each row its sorted distinct word shingles; a shorter text is one shingle, an empty one none."""
    factors = powers(0xD6E8FEB86659FD93, words)
    for first, data, offsets in text_chunks(column):
        hashes, before = word_hashes(data, offsets)
        full = max(0, len(hashes) - words + 1)
        shingles = np.zeros(full, np.uint64)
        for k in range(words):
            shingles += hashes[k : k + full] * factors[k]
        shingles = mix64(shingles)
        for row in range(len(offsets) - 1):
            a, b = int(before[row]), int(before[row + 1])
            if b - a >= words:
                yield first + row, np.unique(shingles[a : b - words + 1])
            elif b > a:
                short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + row, mix64(np.array([short], np.uint64))
            else:
                yield first + row, np.empty(0, np.uint64)
