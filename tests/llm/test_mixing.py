from collections import defaultdict

from pyspark.sql import functions as F

from corpus import SCHEMA, clashing, documents, words
from ledgerlens.llm.mixing import mix_sources, mixed_rows, source_targets, write_mix


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight again and again, stopping sources at their limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        for s in full:
            out[s] = float(most * sizes[s])
            left -= out[s]
        open_ -= full
    return out


def test_targets_stop_at_three_times_a_source(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 5, None: 300}, {"x": 7}, {"a": 5, "b": 5, "c": 0}, {f"s{i:02}": i * i for i in range(40)}):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = targets(sizes)
        assert len(found) == len(sizes)
        assert all(abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source]) for r in found)


def test_mix_meets_targets_and_repeats(spark):
    rows = documents()
    frame = clashing(spark.createDataFrame(rows, SCHEMA).repartition(3))
    mix = mix_sources(frame, block_docs=10, shard_words=4_000)
    found = mix.collect()
    source = {r[0]: r[3] for r in rows}
    size = {r[0]: len(words(r[1])) for r in rows}
    totals, taken = defaultdict(int), defaultdict(int)
    for d, n in size.items():
        totals[source[d]] += n
    assert sorted(r.doc_id for r in found) == sorted(size)
    for r in found:
        assert (r["size"], r.source_size) == (size[r.doc_id], totals[source[r.doc_id]])
        assert r.taken == r["size"] * len(r.shards) <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    want = targets(totals)
    assert all(abs(taken[s] - want[s]) <= max(size[d] for d in size if source[d] == s) for s in totals)
    assert len({s for r in found for s in r.shards}) > 2
    again = mix_sources(frame.repartition(7), block_docs=10, shard_words=4_000).collect()
    assert {r.doc_id: r.shards for r in again} == {r.doc_id: r.shards for r in found}
    copies = mixed_rows(frame, mix)
    assert copies.count() == sum(len(r.shards) for r in found)


def test_rows_with_null_and_repeated_ids_are_mixed_once_for_each_copy(spark):
    rows = documents()
    rows += [(None, *r[1:]) for r in rows[:40]] + rows[40:60] * 2
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(frame, block_docs=10)
    taken, mixed = defaultdict(int), defaultdict(int)
    for r in mix.collect():
        taken[r.doc_id, r.source] += r.taken
    for r in mixed_rows(frame, mix).collect():
        mixed[r.doc_id, r.source] += len(words(r.text))
    assert {k: n for k, n in taken.items() if n} == {k: n for k, n in mixed.items() if n}


def test_small_mixes_are_split_evenly(spark):
    rows = [(i, f"w{i} x", None, "ab"[i % 3 == 0], 4) for i in range(2_000)]
    shards = defaultdict(int)
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA), block_docs=10).collect():
        for shard in r.shards:
            shards[shard] += 1
    assert sorted(shards) == list(range(8))
    assert max(shards.values()) < 1.5 * min(shards.values())


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_written_mix_is_shuffled_within_its_shards(spark, scratch_dir):
    rows = [(i, f"w{i} x", None, "a", 4) for i in range(3_000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    mix = mix_sources(frame, block_docs=100)
    write_mix(frame, mix, f"{scratch_dir}/mix")
    written = spark.read.parquet(f"{scratch_dir}/mix")
    assert sorted((r.shard, r.doc_id) for r in written.collect()) == sorted((s, r.doc_id) for r in mix.collect() for s in r.shards)
    files = defaultdict(list)
    for r in written.select("doc_id", F.input_file_name().alias("file")).collect():
        files[r.file].append(r.doc_id)
    assert len(files) >= 8
    # In a random order about half of all neighbours ascend.
    pairs = [a < b for ids in files.values() for a, b in zip(ids, ids[1:])]
    assert 0.4 < sum(pairs) / len(pairs) < 0.6
