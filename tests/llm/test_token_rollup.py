import os

from corpus import SCHEMA, documents
from ledgerlens.llm.token_rollup import commit_batch, load_ranks, read_totals

FILE = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.tiktoken"


def recount(rows):
    tokenizer, totals = load_ranks(FILE), {}
    for _, text, lang, source, _ in rows:
        n, tokens = totals.get((source, lang), (0, 0))
        totals[source, lang] = (n + 1, tokens + len(tokenizer.encode_ordinary(text or "")))
    return totals


def test_changes_add_up_to_a_recount(spark, scratch_dir):
    path, rows = f"{scratch_dir}/totals", documents()
    frame = lambda rows, sign: spark.createDataFrame(rows, SCHEMA).selectExpr("*", f"{sign} AS sign")
    current = lambda: {(r.source, r.lang): (r.documents, r.tokens) for r in read_totals(spark, path).collect()}
    commit_batch(frame(rows, 1), path, 1, FILE, "v1")
    assert current() == recount(rows)
    revised = [(d, f"{t} and more", lang, "moved", n) for d, t, lang, _, n in rows[:20]]
    changes = frame(rows[:50], -1).union(frame(revised, 1))
    for _ in range(2):  # a batch that runs again counts once
        commit_batch(changes, path, 2, FILE, "v1")
        assert current() == recount(rows[50:] + revised)
    commit_batch(frame(rows[:0], 1), path, 3, FILE, "v1")
    assert current() == recount(rows[50:] + revised)
