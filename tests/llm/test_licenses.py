import random

from corpus import SCHEMA, clashing, documents, prose

from ledgerlens.llm.licenses import TEMPLATES, find_licenses

GNU_HEADER = (
    "This {kind} is free software{sign} you can redistribute it and/or modify it under the terms of the GNU {text} as "
    "published by the Free Software Foundation{sign} either version {version} of the License, or (at your option) any later version."
)


def rows_of(texts):
    return [(i, text, None, None, 0) for i, text in enumerate(texts)]


def licenses(spark, rows):
    found = find_licenses(clashing(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert all(0.75 <= r.containment <= 1 for r in found)
    assert len({(r.doc_id, r.license) for r in found}) == len(found)
    return {(r.doc_id, r.license) for r in found}


def test_states_exactly_each_license(spark):
    rng, texts, want = random.Random(2), [], set()
    for name, notices in TEMPLATES.items():
        for notice in notices:
            for text in (notice, f"{prose(rng, 200)}. {notice.upper()}, {prose(rng, 80)}"):
                want.add((len(texts), name))
                texts.append(text)
    long = max((n for v in TEMPLATES.values() for n in v), key=len).split()
    want.add((len(texts), next(k for k, v in TEMPLATES.items() if " ".join(long) in v)))
    texts += [" ".join([*long[:10], "changed", *long[11:]]), " ".join(long[: len(long) // 2])]
    assert licenses(spark, rows_of(texts) + documents()) == want


def test_standard_notices(spark):
    stated = [
        (GNU_HEADER.format(kind="program", sign=";", text="General Public License", version=2), {"GPL-2.0"}),
        (GNU_HEADER.format(kind="program", sign=":", text="General Public License", version=3), {"GPL-3.0"}),
        (GNU_HEADER.format(kind="library", sign=";", text="Lesser General Public License", version=2.1), {"LGPL-2.1"}),
        (GNU_HEADER.format(kind="program", sign=":", text="Affero General Public License", version=3), {"AGPL-3.0"}),
        # Versions and licenses without a template are no others.
        (GNU_HEADER.format(kind="program", sign=";", text="General Public License", version=1), set()),
        (GNU_HEADER.format(kind="library", sign=";", text="Library General Public License", version=2), set()),
        ("This project is licensed under the MIT License - see the file LICENSE for details", {"MIT"}),
        ("Except where noted, this text is Licensed under CC BY 4.0.", {"CC-BY-4.0"}),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", {"CC-BY-NC-SA-4.0"}),
        ("This work is licensed under a Creative Commons Attribution 3.0 International License.", set()),
        ("Licensed under the MIT License or, at your option, licensed under the Apache License, Version 2.0", {"MIT", "Apache-2.0"}),
    ]
    rows = rows_of([text for text, _ in stated])
    want = {(i, name) for i, (_, names) in enumerate(stated) for name in names}
    assert licenses(spark, rows) == want
    # Repeated rows change nothing.
    assert licenses(spark, rows * 2) == want


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
