"""Exact duplicates by exchanging compressed fingerprints before any text moves.

Every input partition (a sender) sorts the 64-bit fingerprints of its texts and
sends them, Golomb-Rice coded, to the owners of the fingerprint ranges.  An
owner merges the lists and answers each sender with one bit per fingerprint:
set when the fingerprint occurs more than once anywhere.  Only texts with a set
bit are shuffled, and grouping them by their full bytes decides equality, so a
fingerprint collision can never merge two texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.llm.frames import SPACES, only_ids
from ledgerlens.plans.storage import materialize

ship_by_value(__name__)

# Fingerprints one owner merges at a time (8 bytes each, plus its answer).
FINGERPRINTS_PER_OWNER = 2_000_000


def golomb_encode(values: np.ndarray, width: int) -> tuple[bytes, bytes]:
    """Sorted unsigned integers as Golomb-Rice coded gaps: unary quotients, and remainders of ``width`` bytes."""
    gaps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    quotients = gaps >> np.uint64(8 * width) if width < 8 else np.zeros(len(gaps), np.uint64)
    stops = np.cumsum(quotients.astype(np.int64) + 1) - 1
    unary = np.zeros(int(stops[-1]) + 1 if len(stops) else 0, np.uint8)
    unary[stops] = 1
    return np.packbits(unary).tobytes(), gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def golomb_decode(unary: bytes, low: bytes, count: int, width: int) -> np.ndarray:
    """The integers that ``golomb_encode`` coded."""
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:count]
    gaps = np.zeros((count, 8), np.uint8)
    gaps[:, :width] = np.frombuffer(low, np.uint8).reshape(count, width)
    gaps = gaps.view("<u8").ravel()
    if width < 8:
        gaps += (np.diff(stops, prepend=-1) - 1).astype(np.uint64) << np.uint64(8 * width)
    return np.cumsum(gaps, dtype=np.uint64)


def owner_of(prints: np.ndarray, owners: int) -> np.ndarray:
    """The owner of each fingerprint; every owner has an equal range."""
    return ((prints >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def coded_lists(prints: np.ndarray, sender: int, owners: int) -> pd.DataFrame:
    """One coded list of distinct fingerprints for each owner, with a bit for those the sender has twice."""
    prints, copies = np.unique(prints, return_counts=True)
    owner, out = owner_of(prints, owners), []
    for o in np.unique(owner):
        mine = owner == o
        own = prints[mine]
        width = int(np.clip(np.ceil(np.log2(2.0**64 / owners / len(own)) / 8), 1, 8))
        unary, low = golomb_encode(own - own[0], width)
        out.append((int(o), sender, len(own), width, int(own[0].view(np.int64)), unary, low, np.packbits(copies[mine] > 1).tobytes()))
    return pd.DataFrame(out, columns=["owner", "sender", "n", "width", "base", "unary", "low", "twice"])


def merge_lists(lists: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each coded list of one owner, with a flag for every fingerprint that occurs more than once in all of them."""
    decoded = [golomb_decode(r.unary, r.low, r.n, r.width) + np.int64(r.base).astype(np.uint64) for r in lists.itertuples()]
    merged = np.sort(np.concatenate(decoded))
    shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
    flags = []
    for own, r in zip(decoded, lists.itertuples(), strict=True):
        again = np.unpackbits(np.frombuffer(r.twice, np.uint8))[: r.n].astype(bool)
        if len(shared):
            again |= shared[np.minimum(np.searchsorted(shared, own), len(shared) - 1)] == own
        flags.append(again)
    return list(zip(decoded, flags, strict=True))


def _send(owners: int):
    """One coded list per owner from each sender's fingerprints."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return coded_lists(rows["print"].to_numpy().view(np.uint64), int(rows["sender"].iloc[0]), owners)

    return run


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """For each coded list of one owner, the bitmap of fingerprints that occur more than once."""
    bitmaps = [np.packbits(again).tobytes() for _, again in merge_lists(lists)]
    return pd.DataFrame({"sender": lists["sender"].to_numpy(), "owner": lists["owner"].to_numpy(), "bitmap": bitmaps})


def _suspects(owners: int):
    """The ids of one sender whose fingerprint has its bit set."""

    def run(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy().view(np.uint64)
        prints = np.unique(values)
        owner, flagged = owner_of(prints, owners), np.zeros(len(prints), bool)
        for a in answers.itertuples():
            mine = owner == a.owner
            flagged[mine] = np.unpackbits(np.frombuffer(a.bitmap, np.uint8))[: mine.sum()].astype(bool)
        return pd.DataFrame({"id": rows["id"].to_numpy()[flagged[np.searchsorted(prints, values)]]})

    return run


def exact_duplicates(docs: DataFrame, fingerprints_per_owner: int = FINGERPRINTS_PER_OWNER) -> DataFrame:
    """One row per document: the copy that stays, and the size of its group of equal texts.

    Texts are equal when identical after each run of white space becomes one
    space; a null text is empty.  The smallest ``doc_id`` of a group stays.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.  Columns other
    than ``doc_id`` and ``text`` are ignored, and an empty table gives no rows.
    A row without a ``doc_id`` cannot be named, so it is a group of its own.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    prints = materialize(
        docs.select(F.col("doc_id").alias("id"), text.alias("text")).select(
            "id",
            F.xxhash64("text").alias("print"),
            F.sha2("text", 256).alias("sha"),
            F.spark_partition_id().alias("sender"),
        )
    )
    owners = 1 + prints.count() // fingerprints_per_owner
    named = prints.where(F.col("id").isNotNull()).select("id", "print", "sender")
    lists = named.groupBy("sender").applyInPandas(
        _send(owners),
        "owner long, sender int, n int, width int, base long, unary binary, low binary, twice binary",
    )
    answers = lists.groupBy("owner").applyInPandas(_answer, "sender int, owner long, bitmap binary")
    suspects = materialize(
        named.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(_suspects(owners), "id long")
    )
    groups = (
        only_ids(docs.select("doc_id", text.alias("text")), suspects)
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .select(F.sha2("text", 256).alias("same"), "keep", "size")
    )
    found = prints.join(groups, (F.col("sha") == F.col("same")) & F.col("id").isNotNull(), "left")
    keep = F.coalesce("keep", "id")
    return found.select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
