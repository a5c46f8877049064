import random

import corpus_pipeline
from corpus import clashing, prose
from ledgerlens.llm.quality import score_quality

DOCS = "doc_id long, text string, lang string, source string"


def made_up(n=1200):
    """Prose, and junk with symbols or one word again and again."""
    rng, rows, truth = random.Random(3), [], {}
    for i in range(n):
        good = rng.random() < 0.7
        text = prose(rng, rng.randint(20, 80))
        if not good:
            text = text.replace(" ", rng.choice(["### ", " | "])) if rng.random() < 0.5 else "spam " * 50
        rows.append((i, text, "en", rng.choice("abc")))
        truth[i] = int(good)
    return rows, truth


def test_held_out_accuracy(spark):
    rows, truth = made_up()
    labels = spark.createDataFrame([(i, truth[i]) for i in range(0, len(rows), 3)], "doc_id long, quality int")
    docs = clashing(spark.createDataFrame([*rows, (-1, None, None, None), (-2, "", None, "a")], DOCS))
    found = {r.doc_id: r.quality for r in score_quality(docs, labels).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= q <= 1 for q in found.values())
    held = [i for i in truth if i % 3]
    assert sum((found[i] >= 0.5) == truth[i] for i in held) / len(held) > 0.97


def test_without_labels_everything_passes(spark):
    docs = spark.createDataFrame(made_up(50)[0], DOCS)
    none = spark.createDataFrame([(1, None), (999, 0)], "doc_id long, quality int")
    assert {r.quality for r in score_quality(docs, none).collect()} == {1.0}
    assert score_quality(docs.limit(0), none).collect() == []


def test_few_labels_among_many_documents(spark):
    rows, truth = made_up(6000)
    labels = spark.createDataFrame([(i, truth[i]) for i in range(0, len(rows), 60)], "doc_id long, quality int")
    found = {r.doc_id: r.quality for r in score_quality(spark.createDataFrame(rows, DOCS), labels, sample_docs=100).collect()}
    held = [i for i in truth if i % 60]
    assert sum((found[i] >= 0.5) == truth[i] for i in held) / len(held) > 0.9


def test_toxic_documents_of_good_quality_go(spark, scratch_dir):
    rng, (rows, truth) = random.Random(6), made_up()
    toxic = {i: int(rng.random() < 0.3) for i in truth}
    # Insults made up for the test, in otherwise good prose.
    rows = [(i, f"{text} you worthless stupid moron" if toxic[i] else text, *rest) for i, text, *rest in rows]
    labels = [(i, truth[i], toxic[i]) for i in range(0, len(rows), 3)]
    folder = f"{scratch_dir}/toxic"
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in corpus_pipeline.keep_good(spark, docs, folder).collect()}
    held = [i for i in truth if i % 3]
    assert sum((i in kept) == (truth[i] and not toxic[i]) for i in held) / len(held) > 0.95
