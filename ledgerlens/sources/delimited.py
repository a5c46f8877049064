"""CSV deliveries held as file bytes: header checks and line extraction.

Files arrive as rows of a ``binaryFile`` listing, so they are decoded where
they lie: ``mapInArrow`` hands each task a batch of files, each file is read
with Python's ``csv`` module (quotes with doubled quotes inside, quoted line
breaks, ``\\n`` or ``\\r\\n`` line ends) and its records come back as Arrow
batches of text.  Columns are matched by header name, never by position, so
files with reordered columns unite correctly.  Missing-value tokens are
turned into nulls afterwards with a Spark expression.

A file is one task's work: a file cannot be split at an arbitrary byte
without knowing whether that byte lies inside quotes.  Deliveries are many
files of bounded size, so tasks stay balanced as the delivery grows.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ledgerlens.functions.columns import RAW_COLUMNS, REQUIRED_SOURCE_COLUMNS
from ledgerlens.functions.shipping import ship_by_value

ship_by_value(__name__)

# Text encoding of delivered CSV files.
CSV_ENCODING = "ISO-8859-1"

# Field texts a delivered CSV file uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "n/a", "nan", "NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A")

HEADER_SCHEMA = StructType(
    [StructField("path", StringType(), False), StructField("header", ArrayType(StringType()), True)]
)

LINE_SCHEMA = StructType(
    [StructField("path", StringType(), False), StructField("record", LongType(), False)]
    + [StructField(c, StringType(), True) for c in RAW_COLUMNS]
)

# Records per Arrow batch handed back to Spark.
_BATCH_ROWS = 8192


def _records(content: bytes, encoding: str):
    """The records of a file, decoded as they are read; fields may have any length."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(content), encoding, newline="")
    return csv.reader(text, delimiter=",", quotechar='"', doublequote=True, strict=False)


def _header_batches(batches, encoding):
    for batch in batches:
        paths = batch.column("path").to_pylist()
        headers = []
        for content in batch.column("content"):
            first = next(_records(content.as_py() or b"", encoding), None)
            headers.append(first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(headers, pa.list_(pa.string()))],
            names=["path", "header"],
        )


def _line_batches(batches, encoding, source_names, accepted_only=False):
    out_names = ["path", "record"] + list(RAW_COLUMNS)

    def flush(buf):
        arrays = [pa.array(col, pa.string() if i != 1 else pa.int64()) for i, col in enumerate(buf)]
        return pa.RecordBatch.from_arrays(arrays, names=out_names)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            reader = _records(content.as_py() or b"", encoding)
            header = next(reader, None)
            if header is None:
                continue
            where = {}
            for i, name in enumerate(header):
                where.setdefault(name, i)
            picks = [where.get(name) for name in source_names]
            if accepted_only and any(pos is None for pos in picks):
                continue
            buf = [[] for _ in out_names]
            n = 0
            for row in reader:
                if not row:
                    continue
                n += 1
                buf[0].append(path)
                buf[1].append(n)
                width = len(row)
                for j, pos in enumerate(picks):
                    buf[j + 2].append(row[pos] if pos is not None and pos < width else None)
                if len(buf[0]) >= _BATCH_ROWS:
                    yield flush(buf)
                    buf = [[] for _ in out_names]
            if buf[0]:
                yield flush(buf)


def csv_headers(files: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """Per file: ``path`` and ``header``, the field names of its first record."""
    return files.select("path", "content").mapInArrow(
        lambda it: _header_batches(it, encoding), HEADER_SCHEMA
    )


def missing_columns(header, required=REQUIRED_SOURCE_COLUMNS):
    """Sorted array of the required names absent from an array of names (exact case)."""
    wanted = F.array(*[F.lit(c) for c in required])
    return F.array_sort(F.array_except(wanted, F.coalesce(header, F.array().cast("array<string>"))))


def csv_header_check(files: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """Per CSV file: ``path``, ``header``, sorted ``missing_columns`` and ``accepted``."""
    headers = csv_headers(files, encoding)
    missing = missing_columns(F.col("header"))
    return headers.select(
        "path", "header", missing.alias("missing_columns"), (F.size(missing) == 0).alias("accepted")
    )


def null_tokens_to_null(df: DataFrame, columns=RAW_COLUMNS, tokens=CSV_NULL_TOKENS) -> DataFrame:
    """Replace missing-value tokens by null in the named text columns."""
    marks = F.array(*[F.lit(t) for t in tokens])
    return df.withColumns(
        {c: F.when(F.array_contains(marks, F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def csv_lines(files: DataFrame, encoding: str = CSV_ENCODING, accepted_only: bool = False) -> DataFrame:
    """Every data record of every file: ``path``, ``record`` (1-based) and the eight raw columns.

    Fields are picked by header name (``Customer ID`` becomes
    ``Customer_ID``); a required name absent from a file's header gives
    null, unless ``accepted_only`` skips such files while decoding them.
    Blank records are skipped; a short record is padded with nulls.
    """
    lines = files.select("path", "content").mapInArrow(
        lambda it: _line_batches(it, encoding, REQUIRED_SOURCE_COLUMNS, accepted_only), LINE_SCHEMA
    )
    return null_tokens_to_null(lines)


def accepted_csv_lines(files: DataFrame, encoding: str = CSV_ENCODING) -> tuple[DataFrame, DataFrame]:
    """Lines of the files whose header holds all eight names, and the header check.

    The decoder itself skips a file whose header lacks a name, so the lines
    need no join against the check.  The check is returned too, lazily, so a
    job can report rejected files with what they lack.
    """
    return csv_lines(files, encoding, accepted_only=True), csv_header_check(files, encoding)

