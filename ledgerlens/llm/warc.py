"""WARC archives in which repeated payloads are stored once.

Only the headers (page, payload digest, length) are shuffled to find, for each
payload, the page that keeps it; every other page with that payload becomes a
revisit record that refers to it.  Pages are then dealt to archives of bounded
size by a hash of their id, and Spark's text writer puts the records down on
any file system: a record ends in two line breaks, which is the line separator
given to the writer.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.plans.storage import materialize

ship_by_value(__name__)

# Payload bytes that one archive aims at; the reader holds one archive at a time.
ARCHIVE_BYTES = 16_000_000
# Pages that one archive aims at, for tables of many short pages.
ARCHIVE_PAGES = 50_000
# Repeated payloads up to this number (a digest and an id each) are sent to every executor.
BROADCAST_ORIGINALS = 500_000
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def base32(hexed: Column) -> Column:
    """A 40-digit hexadecimal SHA-1 as upper-case base32: eight digits for every five bytes."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.conv(F.substring(hexed, 1 + 10 * g, 10), 16, 10).cast("long") for g in range(4)]
    digits = [F.shiftright(g, 5 * (7 - i)).bitwiseAND(31).cast("int") for g in groups for i in range(8)]
    return F.concat(*[F.substring(F.lit(alphabet), d + 1, F.lit(1)) for d in digits])


def resolve_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """Each page with ``payload_bytes, payload_digest, record_type, refers_to``.

    Of pages with the same payload of at least ``smallest`` bytes, the largest
    ``page_id`` is the response and the others revisit it.  A null payload is
    empty.  A page without an id is always a response.
    """
    payload = F.coalesce("html", F.lit(""))
    headed = pages.select(
        "page_id",
        "url",
        "html",
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32(F.sha1(payload)).alias("payload_digest"),
    )
    originals = materialize(
        headed.where(F.col("payload_bytes") >= smallest)
        .groupBy(F.col("payload_digest").alias("same"))
        .agg(F.max("page_id").alias("original"), F.count("page_id").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    if originals.count() <= BROADCAST_ORIGINALS:
        originals = F.broadcast(originals)
    revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    return (
        headed.join(originals, F.col("payload_digest") == F.col("same"), "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("original")))
        .drop("same", "original")
    )


def _record(written: str) -> Column:
    """One record's text, from the columns of a page and its resolved header."""
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.lit("")).otherwise(F.coalesce("html", F.lit("")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("payload_bytes"), F.lit(CRLF * 2))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "record_type"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {written}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(block)),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), http, block)


def write_archives(
    pages: DataFrame, path: str, smallest: int = 0, archive_bytes: int = ARCHIVE_BYTES, written: str = "1970-01-01T00:00:00Z"
) -> None:
    """Write every page as a WARC record into compressed archives under the new folder ``path``.

    ``written`` is the date of all records, so a retried task writes the same bytes.
    """
    total = pages.agg(F.sum(F.octet_length("html")), F.count(F.lit(1))).first()
    archives = int(1 + (total[0] or 0) // archive_bytes + total[1] // ARCHIVE_PAGES)
    (
        resolve_revisits(pages, smallest)
        .select("page_id", _record(written).alias("value"))
        .repartition(archives, F.xxhash64("page_id", "value"))
        .select("value")
        .write.option("lineSep", CRLF * 2)
        .option("compression", "gzip")
        .text(path)
    )


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split(CRLF)[1:])
        size = int(head["Content-Length"])
        yield head, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import gzip
    import hashlib

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())]
    )
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for head, block in parse_records(gzip.decompress(content.as_py())):
                http, payload = block.split(b"\r\n\r\n", 1)
                digest, size = head["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rsplit(b" ", 1)[1])
                if head["WARC-Type"] == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                    raise ValueError(f"payload of {head['WARC-Record-ID']} does not match its digest")
                rows.append((_page(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), payload))
            if not rows:
                continue
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives under ``path``; responses are checked against their digest."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(_read, READ_SCHEMA)
