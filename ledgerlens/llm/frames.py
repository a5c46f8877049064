"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids up to this number are sent to every executor (about 50 MB as a hash
# table); beyond it the same join runs as a shuffle.
BROADCAST_IDS = 2_000_000

# The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written once as Parquet to a new place in ``folder`` and read from there.

    This cuts lineage like a checkpoint, in a fraction of its space, and lets
    Spark see how large the rows are when it plans a join with them.
    """
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _match(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    ids = ids.select(F.col(ids.columns[0]).alias("__wanted"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, rows[key] == ids["__wanted"], how)


def only_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is in the first column of ``ids`` (a materialised frame)."""
    return _match(rows, ids, key, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose ``key`` is not in the first column of ``ids``; rows with a null key stay."""
    return _match(rows, ids, key, "left_anti")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(words, F.lit(0)).cast("long")
