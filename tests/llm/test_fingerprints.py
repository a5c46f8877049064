import random

import pytest
from corpus import SCHEMA, clashing, documents, edited, prose
from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints
from ledgerlens.llm.fingerprints import build_lexicon, fingerprint, likeness


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_lexicon_counts_documents_of_each_term(spark):
    texts = [f"all {'half' if i % 2 else ''} {'half' if i % 2 else ''} {'two' if i < 2 else ''} own{i}" for i in range(100)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(200, None), (201, "")], "doc_id int, text string")
    terms = {r.term for r in build_lexicon(docs, (0.015, 0.6)).collect()}
    known = spark.createDataFrame([(w,) for w in ("all", "half", "two", "own3", "")], "w string")
    assert {r.w for r in known.withColumn("h", F.xxhash64("w")).collect() if r.h in terms} == {"half", "two"}


def test_equal_texts_have_equal_fingerprints(spark, docs, monkeypatch):
    lexicon = build_lexicon(docs)
    rows = docs.select("doc_id", "text", F.upper("text").alias("other"), F.lit("x").alias("term"), F.lit(1).alias("place"))
    got = fingerprint(rows, ["text", "other"], lexicon).collect()
    assert len(got) == docs.count()
    assert all(r.text == r.other and (r.term, r.place) == ("x", 1) for r in got)
    monkeypatch.setattr(fingerprints, "BROADCAST_TERMS", 0)
    assert sorted(got) == sorted(fingerprint(rows, ["text", "other"], lexicon).collect())
    texts = {r.doc_id: (r.text or "").split() for r in docs.collect()}
    by_words = {}
    for r in got:
        assert by_words.setdefault(tuple(w.lower() for w in texts[r.doc_id]), r.text) == r.text


def test_likeness_tells_edited_from_other_texts(spark):
    rng = random.Random(5)
    words = prose(rng, 40_000).split(" ")
    texts = [" ".join(rng.choices(words, k=rng.choice([30, 100, 400, 1500]))) for _ in range(300)]
    halves = [" ".join(t.split(" ")[: t.count(" ") // 2] + u.split(" ")[: t.count(" ") // 2]) for t, u in zip(texts, texts[1:] + texts[:1])]
    few = [edited(rng, t, t.count(" ") // 30) for t in texts]
    rows = spark.createDataFrame(list(zip(range(300), texts, few, halves, texts[1:] + texts[:1])), "doc_id int, text string, few string, half string, next string")
    marks = fingerprint(rows, ["text", "few", "half", "next"], build_lexicon(rows))
    near = marks.select(*[likeness(F.col("text"), F.col(c)).alias(f"{c}_likeness") for c in ("text", "few", "half", "next")]).collect()
    mean = {c: sum(r[f"{c}_likeness"] for r in near) / len(near) for c in ("few", "half", "next")}
    assert all(r.text_likeness == 1 and 0 <= min(r) and max(r) <= 1 for r in near)
    assert mean["few"] > 0.7 > 0.4 > mean["half"] > 0.15 > 0.08 > mean["next"]
    assert sum(r.half_likeness > r.next_likeness for r in near) > 0.9 * len(near)


def test_odd_and_repeated_rows(spark, docs):
    lexicon = build_lexicon(docs)
    rows = spark.createDataFrame([(1, None), (1, ""), (1, " ."), (2, "one"), (2, "one"), (None, "one"), (3, "onetwo"), (3, "x " * 50_000)], "doc_id int, text string")
    got = fingerprint(clashing(rows), ["text"], lexicon).collect()
    # Three texts without words are one row, as are the two equal rows.
    assert sorted((r.doc_id or 0) for r in got) == [0, 1, 2, 3, 3]
    assert len({r.text for r in got}) == 4
    empty = rows.limit(0)
    assert fingerprint(empty, ["text"], build_lexicon(empty)).collect() == []
    null = spark.range(1).select(likeness(F.lit(None).cast("string"), F.lit("=0")).alias("x"), likeness(F.lit("=0"), F.lit("1" + "-" * 256)).alias("y"))
    assert tuple(null.first()) == (0, 0)
