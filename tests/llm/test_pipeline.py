import corpus_pipeline
from corpus import SCHEMA, documents, prose


def test_stages_keep_clean_documents_and_apply_their_decisions(spark, scratch_dir):
    import random

    rng, rows = random.Random(4), documents()
    item, junk = prose(rng, 30), "spam " * 60
    leak = (5000, f"{prose(rng, 40)} {item}", "en", "a", 0)
    rows += [leak] + [(6000 + i, junk + str(i), "en", "a", 0) for i in range(80)]
    folder = f"{scratch_dir}/tables"
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] < 6000)) for r in rows[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, exact, near, clean = kept
    assert not {i for i in good if i >= 6000} and len([r for r in rows if r[0] < 6000]) - len(good) <= 5
    assert len(exact) < len(good) and len(near) < len(exact) and near - clean == {5000}
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= clean
    assert mixed.count() > 0 and "shard" in mixed.columns


def test_one_of_several_equal_rows_stays(spark):
    rows = [(1, "one text", "en", "a", 8)] * 3 + [(2, "another", "en", "a", 7), (None, "no id", "en", "a", 5)]
    kept = corpus_pipeline.drop_exact_copies(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.text for r in kept.collect()) == ["another", "no id", "one text"]
