"""License notices in texts: MinHash bands retrieve templates, shingle containment decides.

Every overlapping window of a text as long as a template is a candidate.  A
window and a template share a MinHash band when the same shingle has the least
hash in both, so a text can only collide where it holds one of the few shingles
that are least in a template.  The scan therefore looks for those shingles and
builds windows around them alone, which retrieves exactly the windows that a
scan of all of them would.  Everything is built-in expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS = 5
SIMILARITY = 0.75
# One-row bands.  A window that contains 0.75 of a template's shingles shares at least 0.43 of
# the union, so 32 bands miss it with a probability of 0.57 ** 32, about 1 in 60 million.
BANDS = 32
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Short notices by which works state their license, and the openings of the licenses themselves.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
TEMPLATES |= {
    name: [
        f"licensed under the GNU {text}, version {version}",
        f"it under the terms of the GNU {text} as published by the Free Software Foundation, either version {version}",
    ]
    for name, (text, version) in GNU.items()
}
TEMPLATES |= {
    f"CC-{code}-4.0": [f"licensed under a Creative Commons {text} 4.0 International License", f"Licensed under CC {code} 4.0"]
    for code, text in CREATIVE_COMMONS.items()
}
# Words that make another license of a notice.  Numbers do so as well.
QUALIFIERS = ["lesser", "library", "affero", "sharealike", "noncommercial", "noderivatives", "sa", "nc", "nd"]


def _template_words(text: str) -> list[str]:
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _band(shingle: Column, band: int | Column) -> Column:
    return F.xxhash64(shingle, F.lit(band) if isinstance(band, int) else band)


def _marks(shingles: Column) -> Column:
    """The numbers and qualifying words in ``shingles``."""
    words = F.array_distinct(F.split(F.array_join(shingles, " "), " "))
    return F.filter(words, lambda w: w.rlike("^[0-9]+$") | w.isin(QUALIFIERS))


def template_bands(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """For each template and band, the shingle with the least hash: ``license, notice, shingles, band, least, offset``."""
    rows = []
    for name, notices in templates.items():
        for notice in notices:
            words = _template_words(notice)
            rows.append((name, notice, [" ".join(words[i : i + WORDS]) for i in range(max(1, len(words) - WORDS + 1))]))
    table = spark.createDataFrame(rows, "license string, notice string, shingles array<string>")
    ranked = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "*", F.posexplode("shingles").alias("offset", "least")
    )
    return ranked.groupBy("license", "notice", "shingles", "band").agg(
        F.min_by(F.struct("least", "offset"), _band(F.col("least"), F.col("band"))).alias("at")
    ).select("license", "notice", "shingles", "band", "at.*")


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, license, first_word, containment`` for each license that a text states.

    A window of the text must hold at least ``similarity`` of the five-word
    shingles of one of the license's templates, all numbers and qualifying words
    of the template, and no other such word; case and punctuation do not count.
    Of templates found at the same place, only the best counts, so a notice
    states one license.  A license's best place is reported, the first of equals.
    Null, empty and shorter texts state none, and an empty table has no rows.
    Rows with the same id are reported together, repeated ones once.
    """
    spark = docs.sparkSession
    bands = template_bands(spark, templates)
    anchors = [r.least for r in bands.select("least").distinct().collect()]
    longest = max(len(_template_words(n)) for notices in templates.values() for n in notices)
    reach = 2 * longest
    openers = sorted({a.split(" ")[0] for a in anchors})

    def around(words: Column) -> Column:
        # Positions count from 1, and windows begin after a margin of empty words.
        found = F.filter(
            F.sequence(F.lit(1), F.size(words) - WORDS + 1),
            lambda i: F.get(words, i - 1).isin(openers) & F.array_join(F.slice(words, i, WORDS), " ").isin(anchors),
        )
        return F.transform(
            found,
            lambda i: F.struct(
                i.alias("at"),
                F.array_join(F.slice(words, i, WORDS), " ").alias("shingle"),
                F.greatest(i - reach, F.lit(1)).alias("from"),
                F.slice(words, F.greatest(i - reach, F.lit(1)), 2 * reach).alias("words"),
            ),
        )

    text = F.lower(F.coalesce("text", F.lit("")))
    # The words are bound to a name by a one-element array, so the text is split once.
    split = F.array(F.filter(F.split(text, SEPARATORS), lambda w: w != ""))
    none = F.array().cast(f"array<struct<at:int,shingle:string,from:int,words:array<string>>>")
    places = F.transform(split, lambda w: F.when(F.size(w) >= WORDS, around(w)).otherwise(none))[0]
    hits = docs.select("doc_id", F.explode(places).alias("hit")).select("doc_id", "hit.*")

    slack = F.ceil(F.size("shingles") / 4).cast("int")
    start = F.greatest(F.col("at") - F.col("offset") - slack, F.col("from"))
    length = F.size("shingles") + 2 * slack
    window = F.transform(
        F.sequence(start, F.least(start + length - 1, F.col("from") + F.size("words") - WORDS)),
        lambda i: F.array_join(F.slice("words", i - F.col("from") + 1, WORDS), " "),
    )
    least = F.array_min(F.transform("window", lambda s: _band(s, F.col("band"))))
    found = (
        hits.join(F.broadcast(bands), F.col("shingle") == F.col("least"))
        .withColumn("start", start)
        .withColumn("window", window)
        .where(least == _band(F.col("least"), F.col("band")))
        .withColumn("containment", F.size(F.array_intersect("window", "shingles")) / F.size(F.array_distinct("shingles")))
        .where(F.col("containment") >= similarity)
    )
    # The place is what the window has of the template, without the words around it.
    inside = F.filter(F.sequence(F.lit(0), F.size("window") - 1), lambda i: F.array_contains("shingles", F.get("window", i)))
    found = found.withColumn("inside", inside).select(
        "doc_id",
        "license",
        "containment",
        F.size("shingles").alias("length"),
        (F.col("start") + F.array_min("inside")).alias("first_word"),
        (F.col("start") + F.array_max("inside") + WORDS - 1).alias("last_word"),
        _marks(F.array_intersect("window", "shingles")).alias("seen"),
        _marks(F.slice("window", F.array_min("inside") + 1, F.array_max("inside") - F.array_min("inside") + 1)).alias("there"),
        _marks(F.col("shingles")).alias("wanted"),
    )
    found = found.where((F.size(F.array_except("wanted", "seen")) == 0) & (F.size(F.array_except("there", "wanted")) == 0))
    found = found.drop("seen", "there", "wanted").distinct()
    # Places that overlap are one notice.
    by_place = Window.partitionBy("doc_id").orderBy("first_word", "last_word")
    reached = F.max("last_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("opens", F.when(F.col("first_word") <= reached, 0).otherwise(1))
    found = found.withColumn("notice", F.sum("opens").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    better = F.struct("containment", "length", (-F.col("first_word")).alias("place"), "license")
    best = found.groupBy("doc_id", "notice").agg(F.max(better).alias("best")).select("doc_id", "best.*")
    return (
        best.groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", "place")).alias("best"))
        .select("doc_id", "license", (-F.col("best.place")).alias("first_word"), "best.containment")
    )
