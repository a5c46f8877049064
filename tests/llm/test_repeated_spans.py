from collections import Counter

import pytest

from corpus import SCHEMA, clashing, documents
from ledgerlens.llm.repeated_spans import cut_repeated_spans


def brute_force(rows, length):
    data = {d: (t or "").encode() for d, t, *_ in rows}
    seen = Counter(b[i : i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in data.items():
        cut = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                cut[i : i + length] = b"\1" * length
        kept = bytes(c for c, gone in zip(b, cut, strict=True) if not gone)
        out[d] = (len(b), kept, sum(x and not y for x, y in zip(cut, [0, *cut], strict=False)))
    return out


@pytest.mark.parametrize(("length", "block"), [(200, 12_000_000), (200, 30_000), (90, 50_000)])
def test_spans_match_a_count_of_all_strings(spark, length, block):
    rows = documents()
    frame = clashing(spark.createDataFrame(rows, SCHEMA).repartition(4))
    found = cut_repeated_spans(frame, length, block, ranks_per_owner=20_000).collect()
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans)) for r in found}
    assert got == brute_force(rows, length)
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert cut_repeated_spans(spark.createDataFrame([], SCHEMA)).collect() == []
