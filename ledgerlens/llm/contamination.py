"""Benchmark items hidden in documents, found by counting shared q-grams.

An edit changes at most ``q`` of an item's q-grams, so a region within the edit
budget of the item keeps a known least number of them.  Shared q-grams of such a
region also lie close to one diagonal (position in the document minus position
in the item).  Counting them in overlapping diagonal bands leaves few regions,
and aligning the item with each region decides.

The benchmark is broadcast in blocks of bounded size, one pass over the
documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.llm.arrow_text import IS_SPACE, LOWER, text_chunks

ship_by_value(__name__)

# Characters (bytes) of a q-gram.
Q = 8
# Edits allowed for each byte of an item.
EDIT_SHARE = 0.05
# Benchmark text broadcast at once.
BLOCK_BYTES = 1_000_000
SCHEMA = "doc_id long, item_id long, start long, end long, edits int"

FOLD = LOWER.copy()
FOLD[IS_SPACE] = 32
TABLE_BITS = 22


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes with one space for each run of white space: bytes, row offsets, and each byte's old place."""
    data = FOLD[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (data[1:] != 32) | (data[:-1] != 32)
    kept[offsets[:-1][offsets[:-1] < offsets[1:]]] = True  # runs end with their row
    places = np.flatnonzero(kept)
    return data[places], np.searchsorted(places, offsets), places


def _folded_text(text: str) -> bytes:
    data = np.frombuffer(text.encode(), np.uint8)
    return fold(data, np.array([0, len(data)]))[0].tobytes().strip()


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """The bytes of each q-gram (q up to 8) as one integer."""
    out = np.zeros(max(0, len(data) - q + 1), np.uint64)
    for k in range(q):
        out = (out << np.uint64(8)) | data[k : k + len(out)]
    return out


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def best_match(item: bytes, region: bytes) -> tuple[int, int]:
    """Least edits that turn ``item`` into a part of ``region``, and that part's end.

    Columns of the alignment are kept as the bits of two integers, one bit for
    each byte of the item.
    """
    m, mask = len(item), (1 << len(item)) - 1
    has: dict[int, int] = {}
    for i, c in enumerate(item):
        has[c] = has.get(c, 0) | 1 << i
    up, down, score, best, end = mask, 0, m, m, 0
    for j, c in enumerate(region):
        eq = has.get(c, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & mask, up & diagonal
        score += (plus >> m - 1 & 1) - (minus >> m - 1 & 1)
        plus, minus = plus << 1 & mask, minus << 1 & mask
        up, down = minus | ~(diagonal | plus) & mask, plus & diagonal
        if score < best:
            best, end = score, j + 1
    return best, end


class Items:
    """One block of benchmark items, indexed by q-gram."""

    def __init__(self, rows: list[tuple[int, str]], q: int, edit_share: float):
        rows = [(i, _folded_text(t)) for i, t in rows]
        self.q, self.ids = q, [i for i, _ in rows]
        self.texts = [np.frombuffer(t, np.uint8) for _, t in rows]
        # These have no q-gram, and no edit is allowed in them.
        self.short = [(k, t) for k, (_, t) in enumerate(rows) if 0 < len(t) < q]
        self.longest = max(map(len, self.texts))
        self.budgets = np.array([int(edit_share * len(t)) for t in self.texts], np.int64)
        least = np.array([len(t) for t in self.texts]) - q + 1 - q * self.budgets
        self.least = np.maximum(1, least)
        grams = [_grams(t, q) for t in self.texts]
        keys = np.concatenate(grams)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[_slot(self.keys)] = True

    def regions(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, from, to) of the regions that keep enough q-grams; positions count from the row's start."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.maybe[_slot(grams)])
        low, high = (np.searchsorted(self.keys, grams[at], side) for side in ("left", "right"))
        at, low, n = at[high > low], low[high > low], (high - low)[high > low]
        row = np.searchsorted(offsets, at, "right") - 1
        whole = at + self.q <= offsets[row + 1]
        at, low, n, row = at[whole], low[whole], n[whole], row[whole]
        if not len(at):
            return
        hit = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item, width = self.item[hit], self.budgets[self.item[hit]] + 1
        # Rows lie so far apart on the diagonal axis that no band holds parts of two.
        apart = 2 * self.longest + 2
        diagonal = np.repeat(at + row * apart, n) - self.place[hit] + self.longest
        # Each diagonal is in two bands of twice the width, so some band holds a whole match.
        bands = int(diagonal.max()) + 2
        keys = np.concatenate([item * bands + diagonal // width, item * bands + diagonal // width + 1])
        keys, first, counts = np.unique(keys, return_index=True, return_counts=True)
        item, band = keys // bands, keys % bands
        row = np.repeat(row, n)[first % len(hit)]
        for k in np.flatnonzero(counts >= self.least[item]):
            i, r = int(item[k]), int(row[k])
            e, m = int(self.budgets[i]), len(self.texts[i])
            start = int(band[k] - 1) * (e + 1) - self.longest - r * apart - int(offsets[r])
            yield r, i, max(0, start - e), start + 2 * (e + 1) + m + e

    def exact(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
        """The first place of each short item in each row, in the form of ``find``."""
        text = data.tobytes()
        for item, wanted in self.short:
            at = text.find(wanted)
            while at >= 0:
                row = int(np.searchsorted(offsets, at, "right")) - 1
                end = at + len(wanted)
                if end <= offsets[row + 1]:
                    yield (row, item), (0, end - int(offsets[row]))
                    at = int(offsets[row + 1]) - 1
                at = text.find(wanted, at + 1)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int]]:
        """For each (row, item) found: edits and the end of its best match."""
        best = dict(self.exact(data, offsets))
        for row, item, a, b in self.regions(data, offsets):
            text = data[offsets[row] : offsets[row + 1]]
            edits, end = best_match(self.texts[item].tobytes(), text[a : max(a, b)].tobytes())
            if edits <= self.budgets[item]:
                best[row, item] = min(best.get((row, item), (edits, a + end)), (edits, a + end))
        return best


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(*shared.value)
        for batch in batches:
            ids, out = batch.column(0), []
            for first, data, before in text_chunks(batch.column(1)):
                data, offsets, places = fold(data, before)
                for (row, item), (edits, end) in items.find(data, offsets).items():
                    start = max(0, end - len(items.texts[item]))
                    start, end = places[offsets[row] + start] - before[row], places[offsets[row] + end - 1] + 1 - before[row]
                    out.append((ids[first + row].as_py(), items.ids[item], start, end, edits))
            frame = pd.DataFrame(out, columns=["doc_id", "item_id", "start", "end", "edits"])
            yield pa.RecordBatch.from_pandas(
                frame.astype({"doc_id": "Int64", "item_id": "Int64", "start": "int64", "end": "int64", "edits": "int32"}),
                preserve_index=False,
            )

    return run


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's non-empty items in blocks, never more than one block on the driver."""
    block, held = [], 0
    for item, text in benchmark.select("item_id", "text").where(F.trim("text") != "").toLocalIterator():
        block.append((item, text))
        held += len(text.encode())
        if held >= block_bytes:
            yield block
            block, held = [], 0
    if block:
        yield block


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE, q: int = Q, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item.

    Case and the kind and amount of white space do not count, and up to
    ``edit_share`` of an item's bytes may be edited.  Returns ``doc_id, item_id,
    start, end, edits``: the best match and about where its bytes lie.  Items
    shorter than ``q`` bytes must occur as they are.  Null and empty texts match nothing, an empty
    benchmark gives no rows, and repeated rows are reported one by one.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], SCHEMA)
    for block in _blocks(benchmark, block_bytes):
        shared = spark.sparkContext.broadcast((block, q, edit_share))
        found = found.union(docs.select("doc_id", "text").mapInArrow(_scan(shared), SCHEMA))
    return found
