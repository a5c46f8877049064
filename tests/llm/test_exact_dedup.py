import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from corpus import SCHEMA, clashing, documents
from ledgerlens.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode


def test_groups_match_plain_grouping(spark):
    rows = documents()
    groups, norm = defaultdict(list), {}
    for doc_id, text, *_ in rows:
        norm[doc_id] = re.sub(r"[\x20\x09-\x0d]+", " ", text or "")
        groups[norm[doc_id]].append(doc_id)
    frame = clashing(spark.createDataFrame(rows, SCHEMA).repartition(6))
    for owners_of in (2_000_000, 20):
        found = exact_duplicates(frame, fingerprints_per_owner=owners_of).collect()
        assert len(found) == len(rows)
        for r in found:
            group = groups[norm[r.doc_id]]
            assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))
            assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


@given(st.lists(st.integers(0, 2**40), min_size=1, unique=True), st.integers(3, 8))
def test_coded_lists_round_trip(values, width):
    values = np.array(sorted(values), np.uint64)
    assert (golomb_decode(*golomb_encode(values, width), len(values), width) == values).all()
