import hashlib

import pytest
from corpus import SCHEMA, clashing, documents

from ledgerlens.llm.manifest import verify_documents, write_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(nodes):
    """The root of ``nodes`` and, for each of them, its siblings level by level with its place among them."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    proofs[i].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [sha(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """Digests of each row by (id, leaf), built in one pass over lists."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in by_source[s])
        trees.append((leaves, *tree([x[2] for x in leaves])))
    root, upper = tree([t[1] for t in trees])
    out = {}
    for (leaves, subroot, proofs), above in zip(trees, upper):
        for (known, doc_id, own), proof in zip(leaves, proofs):
            siblings = sha(*[x for before, after in proof + above for x in before + after])
            out.setdefault((doc_id if known else None, own), (own, subroot, root, siblings, root, True))
    return out


def manifest_of(spark, rows, folder):
    docs = spark.createDataFrame(rows, SCHEMA)
    write_manifest(clashing(docs), folder)
    return docs


@pytest.mark.parametrize("keep", [1, 2, 16, 17, 10_000])
def test_proofs_equal_a_tree_built_in_one_pass(spark, scratch_dir, keep):
    rows = documents()[:keep]
    got = verify_documents(manifest_of(spark, rows, f"{scratch_dir}/m"), f"{scratch_dir}/m").collect()
    want = expected(rows)
    assert sorted(tuple(r) for r in got) == sorted((r[0], *want[r[0], leaf(r)]) for r in rows)


def test_many_sources_and_one_source(spark, scratch_dir):
    for name, rows in {
        "many": [(i, f"text {i}", None, f"s{i % 40}", 6) for i in range(300)] + [(999, "alone", "en", "t", 5)],
        "one": [(i, f"text {i}", None, "s", 6) for i in range(20)],
        "null": [(3, None, None, None, None), (4, "", "", "", 0)],
    }.items():
        folder = f"{scratch_dir}/{name}"
        got = verify_documents(manifest_of(spark, rows, folder), folder).collect()
        want = expected(rows)
        assert sorted(tuple(r) for r in got) == sorted((r[0], *want[r[0], leaf(r)]) for r in rows)


def test_changed_and_unknown_documents_fail(spark, scratch_dir):
    rows = documents()[:60]
    manifest_of(spark, rows, f"{scratch_dir}/m")
    changed = [(i, (t or "") + "!" if i % 2 else t, *rest) for i, t, *rest in rows] + [(5, "new", None, None, 3), (None, "x", None, None, 1)]
    got = {r.doc_id: r for r in verify_documents(spark.createDataFrame(changed, SCHEMA), f"{scratch_dir}/m").collect()}
    want = {k[0]: v for k, v in expected(rows).items()}
    for i, *_ in rows:
        assert got[i].verified == (i % 2 == 0) == (got[i].folded_root == got[i].root)
        assert (got[i].leaf, got[i].subroot, got[i].root, got[i].proof_sha256) == want[i][:4]
    assert not got[5].verified and got[5].leaf is None and got[5].folded_root is None and not got[None].verified


def test_repeated_rows_and_ids(spark, scratch_dir):
    rows = [(7, "same", "en", "a", 4)] * 40 + [(7, "other", "en", "a", 5), (None, "no id", None, "a", 5), (None, "no id", None, "a", 5)]
    got = verify_documents(manifest_of(spark, rows, f"{scratch_dir}/m"), f"{scratch_dir}/m").collect()
    assert len(got) == len(rows) and all(r.verified for r in got)


def test_empty_table(spark, scratch_dir):
    docs = manifest_of(spark, [], f"{scratch_dir}/m")
    assert verify_documents(docs, f"{scratch_dir}/m").collect() == []
    row = verify_documents(spark.createDataFrame([(1, "a", None, None, 1)], SCHEMA), f"{scratch_dir}/m").first()
    assert row.root is None and not row.verified
