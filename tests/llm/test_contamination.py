import random

from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import SCHEMA, clashing, documents, prose
from ledgerlens.llm.contamination import best_match, find_leaks


def edits(item, region):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in region:
        new = [0]
        for i, d in enumerate(item, 1):
            new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (c != d)))
        row, best = new, min(best, new[-1])
    return best


@settings(deadline=None)
@given(st.binary(min_size=1, max_size=12), st.binary(max_size=30))
def test_alignment_matches_the_full_table(item, region):
    item, region = bytes(b % 3 for b in item), bytes(b % 3 for b in region)
    assert best_match(item, region)[0] == edits(item, region)


def test_finds_planted_items_only(spark):
    rng = random.Random(5)
    items = [prose(rng, n) for n in (12, 30, 60, 25)]
    one_edit = items[2][:100] + "Q" + items[2][101:]
    texts = [
        (1, f"{prose(rng, 50)} {items[0]} {prose(rng, 9)}", {0}),
        (2, items[1].upper().replace(" ", "\n"), {1}),
        (3, f"{items[3]} {prose(rng, 400)} {one_edit}", {2, 3}),
        (4, items[2][: len(items[2]) // 2], set()),
        (5, prose(rng, 300), set()),
        (6, None, set()),
        (7, "", set()),
    ]
    rows = [(i, t, None, None, 0) for i, t, _ in texts] + documents()
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, " "), (10, "t1ny"), (11, "\t\n")], "item_id long, text string")
    frame = clashing(spark.createDataFrame(rows, SCHEMA).repartition(3))
    for block in (1_000_000, 100):
        found = {(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark, block_bytes=block).collect()}
        assert found == {(i, item) for i, _, held in texts for item in held}
    assert find_leaks(frame, benchmark.limit(0)).collect() == []
    assert find_leaks(frame.limit(0), benchmark).collect() == []


def test_equals_alignment_of_all_pairs(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (8, 20, 40)] + ["q 7 z", " x9\tx9 "]
    texts = ["", " ", "q 7", " z", "q  7\n z", "aq 7 zb", "x9x9", "\n x9  x9"]
    for item in items[:3] * 6:
        changed = list(item)
        for _ in range(rng.randrange(6)):
            changed[rng.randrange(len(changed))] = rng.choice("xyz ")
        texts.append(f"{prose(rng, 9)}  {''.join(changed).replace(' ', rng.choice([' ', '  ', ' \n\t']))}  {prose(rng, 5)}")
    found = find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    ).collect()
    plain = [" ".join(t.split()).encode() for t in items]
    least = {(d, i): edits(p, " ".join(t.split()).encode()) for d, t in enumerate(texts) for i, p in enumerate(plain)}
    want = {pair: n for pair, n in least.items() if n <= int(0.05 * len(plain[pair[1]]))}
    assert {(r.doc_id, r.item_id): r.edits for r in found} == want and len(want) > 12
    for r in found:
        if r.edits == 0:
            assert " ".join(texts[r.doc_id][r.start : r.end].split()) == " ".join(items[r.item_id].split())
