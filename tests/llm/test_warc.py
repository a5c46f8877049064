import base64
import gzip
import hashlib
from pathlib import Path

from ledgerlens.llm.warc import parse_records, read_archives, write_archives

PAGES = "page_id long, url string, html string, record_type string"


def rows():
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", "", None, "<b>same</b>", "<b>same</b>", "<b>same</b>", "x" * 300_000]
    return [(i, f"http://example.com/{i} a" if i % 3 else None, h, "clash") for i, h in enumerate(html)]


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame(rows(), PAGES)
    for smallest in (0, 5):
        path = f"{scratch_dir}/archives-{smallest}"
        write_archives(pages, path, smallest, archive_bytes=100_000)
        found = {r.page_id: r for r in read_archives(spark, path).collect()}
        assert len(found) == len(rows())
        for page, _, html, _ in rows():
            data = (html or "").encode()
            equal = [p for p, _, h, _ in rows() if (h or "") == (html or "") and len(data) >= smallest] or [page]
            r = found[page]
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert (r.record_type, r.refers_to) == (("response", None) if page == max(equal) else ("revisit", max(equal)))
            assert bytes(r.payload) == (data if r.record_type == "response" else b"")
        assert len(list(Path(path).glob("*.gz"))) > 1


def test_records_have_the_headers_of_the_format(spark, scratch_dir):
    write_archives(spark.createDataFrame(rows(), PAGES), f"{scratch_dir}/a")
    heads = [h for f in Path(f"{scratch_dir}/a").glob("*.gz") for h, _ in parse_records(gzip.decompress(f.read_bytes()))]
    assert all({"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= set(h) for h in heads)


def test_empty_table(spark, scratch_dir):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").collect() == []
