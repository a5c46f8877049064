import random
from itertools import combinations

import pytest

from corpus import SCHEMA, clashing, documents, prose, words
from ledgerlens.llm.shingle_join import similar_documents


def brute_force(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: (len(s), root(d)) for d, s in sets.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_all_pairs(spark, seed):
    rows = documents(seed)
    found = similar_documents(clashing(spark.createDataFrame(rows, SCHEMA).repartition(5))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)
    assert len(found) == len(rows)


def test_links_beside_more_typical_sets_that_are_not_similar(spark):
    rng = random.Random(5)
    passage = prose(rng, 84)
    rows = [(i, f"{passage} {prose(rng, 8)}", None, None, 0) for i in range(6)]
    for i in range(50):
        variant = f"{passage} {prose(rng, 38)}"
        rows += [(100 + 3 * i + k, f"{variant} {prose(rng, 1)}", None, None, 0) for k in range(3)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows)
    assert {found[i][1] for i in range(6)} == {0}


def test_links_are_found_when_no_first_choice_is_similar(spark):
    rng = random.Random(7)
    passage = prose(rng, 84)
    rows = [(i, f"{passage} {prose(rng, 8)}", None, None, 0) for i in range(2)]
    # These share more of their text with others than the two above do, but no two of them are similar.
    parts = combinations([prose(rng, 19) for _ in range(11)], 2)
    rows += [(100 + i, f"{passage} {one} {two}", None, None, 0) for i, (one, two) in enumerate(parts)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_force(rows)
    assert found[1][1] == 0


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_chain_of_links_is_one_component(spark, tmp_path):
    from ledgerlens.llm.components import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links, str(tmp_path)).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3}
