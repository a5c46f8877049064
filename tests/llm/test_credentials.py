import re

from corpus import SCHEMA, clashing, documents
from ledgerlens.llm.credentials import scan_credentials

# All keys and passwords here are made up for the test.
KEY = "AKIA" + "ABCD1234" * 2
TEXTS = [
    None,
    "",
    "no secrets here, password: short",
    'é password="hunter2hunter2" and token = "0123456789abcdef0123456789abcdef"',
    f"{KEY} x {KEY}Z AKIA12 deadbeefdeadbeef0g",
    "secret=token=abcdefghijklmnop API-KEY: no api_key:  abcdefghijkl apikey='AAAAAAAAAAAA'",
    "PassWord : 123456789012password=123456789012",
    "user=maria https://db.example.com/x password=correcthorsebattery",
    "user=maria " + "z " * 400 + "https://db.example.com/x",
    "user=maria https://db.example.com/x",
]


def strong(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = []
    for order, (kind, pattern, flags, group, least) in enumerate(
        [("assign", assign, re.I | re.A, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 0, 18), ("hex", "[0-9a-f]+", 0, 0, 16)]
    ):
        out += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return sorted(out)


def test_strong_spans_match_a_plain_scan(spark):
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(TEXTS)] + documents()
    found = scan_credentials(clashing(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert len(found) == len(rows)
    text = {r[0]: r[1] for r in rows}
    for r in found:
        assert [tuple(s) for s in r.strong] == strong(text[r.doc_id])
        assert {tuple(s) for s in r.strong} <= {tuple(s) for s in r.spans}


def test_weak_parts_are_reported_only_together(spark):
    rows = [(i, t, "en", "a", 0) for i, t in enumerate(TEXTS)]
    kinds = {r.doc_id: [s.kind for s in r.spans] for r in scan_credentials(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kinds[7] == ["identifier", "endpoint", "assign"]
    assert kinds[8] == kinds[9] == []


def test_empty_table(spark):
    assert scan_credentials(spark.createDataFrame([], SCHEMA)).collect() == []
