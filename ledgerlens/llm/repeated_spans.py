"""Byte strings that occur more than once in the corpus, found by prefix doubling.

The rank of a position names the ``n`` bytes that start there.  Two ranks at an
offset of ``n`` name twice as many bytes, so a few rounds reach the threshold.
Ranks are 64-bit fingerprints, equal for equal bytes everywhere, so each task
pairs them up without asking others; Spark sorts ranks across the corpus only to
find those that are unique, whose positions then drop out.

The first sort is at ``SEED`` bytes and needs only one position in about eighty:
every threshold-long string is represented by the least rank among the seeds
inside it, and equal strings pick equal seeds.  Neighbouring strings with one
seed form a run.  Where all runs of a seed are equal, all of their strings are
repeated; where they differ, their strings are sorted again at the full
threshold.  That second sort exchanges coded lists between blocks of documents
and owners of rank ranges, in which a string that fills half the corpus is one
entry for each block.  Only documents that hold a repeated seed are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.llm.arrow_text import mix64, text_chunks
from ledgerlens.llm.exact_dedup import coded_lists, merge_lists, owner_of
from ledgerlens.llm.frames import only_ids, without_ids
from ledgerlens.plans.storage import materialize

ship_by_value(__name__)

THRESHOLD = 200
SEED = 32
# Text that one task holds at a time, and ranks that one owner sorts.
BLOCK_BYTES = 12_000_000
RANKS_PER_OWNER = 4_000_000
CHUNK = 1 << 18
SPANS = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"


def _pair(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of the bytes from each position to ``offset`` further than its rank covers."""
    out = ranks[:-offset] * np.uint64(0x9E3779B97F4A7C15)
    out ^= out >> np.uint64(32)
    out += ranks[offset:]
    return mix64(out)


def _ranks(data: np.ndarray, upto: int, ranks: np.ndarray | None = None, covers: int = 0) -> np.ndarray:
    """Rank of every ``upto`` bytes of ``data``, doubling from eight bytes or from ``ranks``."""
    if len(data) < upto:
        return np.empty(0, np.uint64)
    if ranks is None:
        words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
        ranks, covers = mix64(words.astype(np.uint64)), 8
    while covers < upto:
        step = min(covers, upto - covers)
        ranks, covers = _pair(ranks, step), covers + step
    return ranks


def _seeds(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` ranks, the position of its least one, the first of equals."""
    place = np.uint64(31)
    least = (ranks >> place << place) | np.arange(len(ranks), dtype=np.uint64)
    covers = 1
    while covers < width:
        step = min(covers, width - covers)
        least, covers = np.minimum(least[:-step], least[step:]), covers + step
    return (least & np.uint64((1 << 31) - 1)).astype(np.int64)


def _strings(data: np.ndarray, offsets: np.ndarray, threshold: int):
    """Starts of all threshold-long strings inside one row, seed ranks, and each string's seed position."""
    ranks = _ranks(data, SEED)
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.flatnonzero(np.diff(offsets) >= threshold)
    np.add.at(inside, offsets[long], 1)
    np.add.at(inside, offsets[long + 1] - threshold + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside))
    if not len(starts):
        return starts, ranks, starts
    return starts, ranks, _seeds(ranks, threshold - SEED + 1)[starts]


def _runs(ranks: np.ndarray, starts: np.ndarray, seeds: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Seed position of each run of strings, and a fingerprint of all the bytes that the run covers."""
    first = np.flatnonzero((np.diff(seeds, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1))
    last = np.append(first[1:], len(starts)) - 1
    covers = (starts[last] - starts[first]).astype(np.uint64)
    # The first and last string overlap, as both hold the seed, so together they are the whole run.
    for end in (first, last):
        for step in (*range(0, threshold - SEED, SEED), threshold - SEED):
            covers = mix64(covers * np.uint64(0x9E3779B97F4A7C15) + ranks[starts[end] + step])
    return seeds[first], covers


def _seed_ranks(threshold: int):
    """(document, seed rank, run fingerprint) of every run of strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, offsets in text_chunks(batch.column(1), CHUNK):
                starts, ranks, seeds = _strings(data, offsets, threshold)
                if not len(starts):
                    continue
                at, covers = _runs(ranks, starts, seeds, threshold)
                row = np.searchsorted(offsets, at, "right") - 1
                columns = [ids[first + row], ranks[at].view(np.int64), covers.view(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["id", "rank", "run"])

    return run


def _among(ranks: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``ranks`` are in the sorted ``known``."""
    if not len(known):
        return np.zeros(len(ranks), bool)
    return known[np.minimum(np.searchsorted(known, ranks), len(known) - 1)] == ranks


def _candidates(texts: pa.Table, mixed: np.ndarray, equal: np.ndarray, threshold: int):
    """For each chunk: its place and bytes, strings known to be repeated, and strings to sort with their full ranks."""
    column = texts["text"].combine_chunks()
    for first, data, offsets in text_chunks(column, CHUNK):
        starts, ranks, at = _strings(data, offsets, threshold)
        open_, sure = starts[_among(ranks[at], mixed)], starts[_among(ranks[at], equal)]
        full = _ranks(data, threshold, ranks, SEED)[open_] if len(open_) else np.empty(0, np.uint64)
        yield first, data, offsets, sure, open_, full


def _seeds_of(known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted seed ranks of a block whose runs differ, and those whose runs are all equal."""
    rows = [r for r in known.to_pylist() if r["owner"] is None]
    return tuple(
        np.sort(np.concatenate([np.empty(0, np.uint64), *[np.frombuffer(r["data"], np.uint64) for r in rows if r["equal"] is kind]]))
        for kind in (False, True)
    )


def _send(owners: int, threshold: int):
    """Coded lists of the full-length ranks of a block's undecided strings, one for each owner."""

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        full = [found[-1] for found in _candidates(texts, *_seeds_of(known), threshold)]
        full = np.concatenate([np.empty(0, np.uint64), *full])
        block = texts["block"][0].as_py() if len(texts) else 0
        return pa.Table.from_pandas(coded_lists(full, block, owners), LISTS, preserve_index=False)

    return run


def _repeated(lists: pd.DataFrame) -> pd.DataFrame:
    """One bit for each rank of a block: whether it occurs more than once anywhere."""
    bits = [np.packbits(again).tobytes() for _, again in merge_lists(lists)]
    return pd.DataFrame({"block": lists["sender"], "equal": None, "owner": lists["owner"], "data": bits})


def _cut(owners: int, threshold: int):
    """Each text of a block with its repeated spans and what is left of it."""

    def run(texts: pa.Table, known: pa.Table) -> pa.Table:
        chunks = list(_candidates(texts, *_seeds_of(known), threshold))
        ranks = np.unique(np.concatenate([np.empty(0, np.uint64), *[c[-1] for c in chunks]]))
        bits = {r["owner"]: r["data"] for r in known.to_pylist() if r["owner"] is not None}
        owner, again = owner_of(ranks, owners), np.zeros(len(ranks), bool)
        for o, data in bits.items():
            mine = np.flatnonzero(owner == o)
            again[mine] = np.unpackbits(np.frombuffer(data, np.uint8))[: len(mine)]
        ids, rows = texts["doc_id"].combine_chunks(), []
        for first, data, offsets, sure, open_, full in chunks:
            starts = np.concatenate([sure, open_[_among(full, ranks[again])]])
            change = np.zeros(len(data) + 1, np.int64)
            change[starts] += 1
            change[starts + threshold] -= 1
            covered = np.cumsum(change)[:-1] > 0
            for row in range(len(offsets) - 1):
                a, b = int(offsets[row]), int(offsets[row + 1])
                own = covered[a:b]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                spans = [{"start": int(s), "end": int(e)} for s, e in edges]
                rows.append((ids[first + row].as_py(), b - a, spans, data[a:b][~own].tobytes()))
        columns = zip(*rows) if rows else [[] for _ in OUT]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, OUT, strict=True)], schema=OUT)

    return run


LISTS = pa.schema(
    [("owner", pa.int64()), ("sender", pa.int64()), ("n", pa.int64()), ("width", pa.int64()), ("base", pa.int64()), ("unary", pa.binary()), ("low", pa.binary()), ("twice", pa.binary())]
)
LISTS_SQL = "owner long, sender long, n long, width long, base long, unary binary, low binary, twice binary"
KNOWN = "block long, equal boolean, owner long, data binary"
OUT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]
)


def cut_repeated_spans(
    docs: DataFrame, threshold: int = THRESHOLD, block_bytes: int = BLOCK_BYTES, ranks_per_owner: int = RANKS_PER_OWNER
) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: the repeated byte spans of each text, and the bytes outside them.

    A span is a maximal run of bytes covered by strings of ``threshold`` bytes
    (at least 40) that start at another place too, in the same text or in any
    other.  Every copy is cut, and matches never cross texts.  A null text is
    empty; it and texts below the threshold have no spans.  Repeated rows are
    copies of each other.  A row without an id takes no part and stays whole.
    ``kept`` is binary, as a cut may split a character.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, owners = int(1 + size // block_bytes), int(1 + size // 4 // ranks_per_owner)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("long").alias("block")
    texts = docs.select(block, F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    seeds = texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(_seed_ranks(threshold), "id long, rank long, run long")
    shared = (
        seeds.groupBy(F.col("rank").alias("same"))
        .agg(F.count(F.lit(1)).alias("n"), (F.min("run") == F.max("run")).alias("equal"))
        .where("n > 1")
        .drop("n")
    )
    found = materialize(seeds.join(shared, F.col("rank") == F.col("same")).select("id", "rank", "equal").distinct())
    known = found.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long").alias("block"), "equal", "rank").distinct()
    known = materialize(known.groupBy("block", "equal").applyInArrow(_pack, KNOWN))
    undecided = only_ids(texts, materialize(found.where("not equal").select("id").distinct()))
    lists = undecided.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_send(owners, threshold), LISTS_SQL)
    known = known.union(materialize(lists.groupBy("owner").applyInPandas(_repeated, KNOWN)))
    touched = materialize(found.select("id").distinct())
    whole = without_ids(texts, touched).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
        F.col("text").cast("binary").alias("kept"),
    )
    cut = only_ids(texts, touched).groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_cut(owners, threshold), SPANS)
    return whole.union(cut)


def _pack(table: pa.Table) -> pa.Table:
    """The seed ranks of one kind in a block as one row."""
    row = {"block": table["block"][0].as_py(), "equal": table["equal"][0].as_py(), "owner": None, "data": table["rank"].to_numpy().tobytes()}
    return pa.Table.from_pylist([row], pa.schema([("block", pa.int64()), ("equal", pa.bool_()), ("owner", pa.int64()), ("data", pa.binary())]))
