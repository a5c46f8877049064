"""Similarity join of documents on their sets of word shingles.

Sets of similar size fall into the same size band.  In a band, the shingle
domain is partitioned by hash into parts that hold a few shingles of each set,
and the content of a part is a signature.  Two sets that differ in few shingles
have parts without any difference, so they share signatures, whereas sets with
only a passage in common rarely agree on a whole part.

Signatures only propose pairs, and every proposed pair is verified on the full
sets.  At first a document is compared only with the set that its signature
groups propose most often; verified links merge components, so copies by the
thousand never meet each other one by one.

What is left are sets that agree with others on a part but are not similar to
their hub, for instance copies with too many edits.  These are regrouped by
their rarest shingles: two similar sets must have one in common.  In a heavily
edited copy these are its edits, so it no longer meets the copies of the same
original that were edited elsewhere.  Then a few hubs of each group that still
holds several components meet all other members and leave the group, more of
them in each round, until no group has an untested pair of two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value
from ledgerlens.llm.arrow_text import mix64, shingle_sets
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.frames import only_ids, stored
from ledgerlens.plans.storage import remove_own, workspace

ship_by_value(__name__)

WORDS = 5
# Two sets link when 100 * intersection >= 75 * union.
PERCENT = 75
# Signatures of a set in each of its bands.  A part agrees with a chance of at least 0.22 at the
# least similarity, so two linked sets miss each other with a probability of 0.78 ** 80, or 2e-9.
SIGNATURES = 80
# Shingles in one part, for the smallest sets of a band.
PART_SHINGLES = 2.5
# Numbers of 64 bits that hold, for each hash value, whether a set has an odd number of shingles there.
PARITY_WORDS = 16
# Hubs that leave a group in the first round that has all pairs of its hubs tested, and their growth from round to round.
HUBS = 1
HUB_GROWTH = 8
# Size classes between a size and its double.  Narrow classes let sets of nearly equal size meet on fewer of their shingles.
SIZE_CLASSES = 16
# Side of a set in a group whose members may all meet.
ANY_SIDE = 0
SEEDS = mix64(np.arange(1, SIGNATURES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _band_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    """Hashed contents of ``SIGNATURES`` parts of the domain, from as many partitionings as that takes."""
    least = 1 << band
    parts = max(2, int(np.ceil(least / PART_SHINGLES)))
    ways = -(-SIGNATURES // parts)
    codes = mix64(shingles[None, :] ^ SEEDS[:ways, None])
    part = (((codes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
    part = (part + np.arange(ways)[:, None] * parts).ravel()
    codes = codes.ravel()[part < SIGNATURES]
    part = part[part < SIGNATURES]
    # Sums of 26-bit pieces are exact in the floating-point totals of bincount.
    pieces = [np.bincount(part, (codes >> np.uint64(s)) & np.uint64((1 << 26) - 1), SIGNATURES) for s in (0, 26)]
    total = pieces[0].astype(np.uint64) + (pieces[1].astype(np.uint64) << np.uint64(32))
    held = np.flatnonzero(np.bincount(part, minlength=SIGNATURES) >= (2 if least >= 16 else 1))
    return mix64(mix64(total[held]) + np.uint64(band * SIGNATURES) + held.astype(np.uint64))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of a set in its size band, and in the next one if its larger partners may be there."""
    n = len(shingles)
    if n < 3:
        return np.empty(0, np.uint64)
    band = n.bit_length() - 1
    bands = [band] * (n > 3) + [band + 1] * (100 * n >= PERCENT * (2 << band))
    return np.concatenate([_band_signatures(shingles, b) for b in bands]) if bands else np.empty(0, np.uint64)


SKETCH = "doc_id long, n long, same long, signatures array<long>"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, same, found = [], [], []
        for _, shingles in shingle_sets(batch.column(1), WORDS):
            n.append(len(shingles))
            same.append(int(mix64(shingles ^ SEEDS[0]).sum(dtype=np.uint64).view(np.int64)))
            found.append(signatures(shingles).view(np.int64))
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *found]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.int64()), lists], names=["doc_id", "n", "same", "signatures"]
        )


def parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each hash value: set when an odd number of shingles has it.

    Every bit in which two sets differ takes a shingle that only one of them has.
    """
    value = (mix64(shingles ^ SEEDS[1]) >> np.uint64(32)).astype(np.int64) % (64 * PARITY_WORDS)
    return np.packbits(np.bincount(value, minlength=64 * PARITY_WORDS) % 2 == 1).view(np.int64)


SETS = "id long, shingles array<long>, parity array<long>"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s.view(np.int64) for _, s in shingle_sets(batch.column(1), WORDS)]
        bits = np.concatenate([np.empty(0, np.int64), *[parity(s.view(np.uint64)) for s in found]])
        odd = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * PARITY_WORDS, bits)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *found]))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, odd], names=["id", "shingles", "parity"])


def _verify(pairs: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough; ``sizes`` is the sum of both sizes."""
    # Parities are short, and rule out most pairs before any set moves.
    one = sets.select(F.col("id").alias("a"), F.col("parity").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("parity").alias("two"))
    apart = reduce(add, [F.bit_count(F.get("one", F.lit(i)).bitwiseXOR(F.get("two", F.lit(i)))) for i in range(PARITY_WORDS)])
    close = (100 + PERCENT) * apart <= (100 - PERCENT) * F.col("sizes")
    pairs = stored(pairs.join(one, "a").join(two, "b").where(close).select("a", "b"), folder)
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    both = F.size(F.array_intersect("one", "two"))
    enough = 100 * both >= PERCENT * (F.size("one") + F.size("two") - both)
    return stored(pairs.join(one, "a").join(two, "b").where(enough).select("a", "b"), folder)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to.  Words are
    lower-cased in A to Z; a text of fewer than five words is one shingle.  Null
    and empty texts have no shingles and link with nothing.  Repeated rows link
    with each other; a row without an id is never linked.
    """
    spark = docs.sparkSession
    steps = workspace(spark, "links")
    result = stored(_labelled(docs, steps), workspace(spark, "components"))
    remove_own(spark, steps)
    return result


def _labelled(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``similar_documents``, read from steps in ``folder``."""
    sketch = stored(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH), folder)
    equal = stored(
        sketch.where("n > 0 and doc_id is not null").groupBy("n", "same").agg(F.min("doc_id").alias("first")),
        folder,
    )
    apart = only_ids(sketch, equal.select("first"))
    groups = apart.select(F.col("doc_id").alias("id"), "n", F.explode("signatures").alias("signature")).withColumn(
        "members", F.count(F.lit(1)).over(Window.partitionBy("signature"))
    )
    groups = stored(groups.where("members > 1").drop("members"), folder)
    sets = stored(
        only_ids(docs.select("doc_id", "text"), stored(groups.select("id").distinct(), folder)).mapInArrow(
            _sets, SETS
        ),
        folder,
    )
    found = _linked(groups, sets, folder).withColumnRenamed("id", "first")
    labels = equal.join(found, "first", "left").select("n", "same", F.coalesce("component", "first").alias("component"))
    return sketch.join(labels, ["n", "same"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def _linked(groups: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """``id, component`` of the sets that verified links connect."""
    # A shingle of only one set is in no intersection.
    alone = (
        sets.select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("sets"), F.min("id").alias("id"))
        .where("sets = 1")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("alone"))
    )
    shared = F.size("shingles") - F.coalesce("alone", F.lit(0))
    able = sets.join(alone, "id", "left").select("id", shared.alias("shared")).where(100 * F.col("shared") >= PERCENT * F.size("shingles"))
    none = groups.select("id", F.col("id").alias("component")).limit(0)
    groups = _mixed(groups.join(able, "id").withColumn("side", F.lit(ANY_SIDE)), none, folder)
    tested = stored(_first_choices(groups), folder)
    links = _verify(tested, sets, folder)
    labels = connected_components(links, folder) if links.head(1) else none
    left = stored(_mixed(groups, labels, folder).select("id", "n").distinct(), folder)
    groups, hubs = _by_rare_shingles(left, sets, folder), HUBS
    while True:
        groups = _mixed(groups, labels, folder)
        if not groups.head(1):
            return labels
        pairs = stored(_hub_pairs(groups, hubs).join(tested, ["a", "b"], "left_anti"), folder)
        tested = tested.union(pairs)
        groups, hubs = groups.where(F.col("place") > hubs), hubs * HUB_GROWTH
        new = _verify(pairs, sets, folder)
        if new.head(1):
            links = links.union(new)
            labels = connected_components(links, folder)


def _by_rare_shingles(members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Groups of the ``members`` (``id, n``) in which any two similar ones meet.

    Shingles are ordered from rare to common.  If the first one that two sets
    have in common comes late in either, too few are left for the sets to be
    similar.  So a set joins the groups of its first shingles only, and of
    fewer of them the larger the partner is.  A group is one shingle and the
    size classes of both partners.  ``shared`` is the most that a set can have
    in common with another from this shingle on.
    """
    held = only_ids(sets.select("id", F.explode("shingles").alias("shingle")), members.select("id"), "id")
    often = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    one = Window.partitionBy("id")
    # Shingles of only one set come first; they are counted but lead to nobody.
    after = F.count(F.lit(1)).over(one) - F.row_number().over(one.orderBy("sets", "shingle")) + 1
    rare = held.join(often, "shingle").select("id", "shingle", after.alias("shared")).join(members, "id")

    def size_class(size: Column) -> Column:
        return F.floor(F.log2(size) * SIZE_CLASSES)

    least, most = F.col("n") * PERCENT / 100, F.col("n") * 100 / PERCENT
    # The tolerance keeps sizes on a limit in, whatever rounding does.
    partner = F.explode(F.sequence(size_class(least - 1e-6), size_class(most + 1e-6)))
    rare = rare.where(100 * F.col("shared") >= PERCENT * F.col("n")).withColumn("own", size_class(F.col("n"))).withColumn("partner", partner)
    smallest = F.greatest(F.pow(F.lit(2.0), F.col("partner") / SIZE_CLASSES), least) - 1e-6
    return stored(
        rare.where((100 + PERCENT) * F.col("shared") >= PERCENT * (F.col("n") + smallest)).select(
            F.xxhash64("shingle", F.least("own", "partner"), F.greatest("own", "partner")).alias("signature"),
            "id",
            "n",
            "shared",
            F.signum(F.col("own") - F.col("partner")).cast("int").alias("side"),
        ),
        folder,
    )


def _mixed(groups: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """The signature groups that still hold more than one component, with each member's component and place.

    In a group of two size classes, both must have members; ``side`` is -1 in the smaller and 1 in the larger class,
    and ``ANY_SIDE`` where all members may meet.  The most typical set, the one with the fewest shingles of its own, comes first.
    """
    group = Window.partitionBy("signature")
    typical = group.orderBy((F.col("shared") / F.col("n")).desc(), F.col("n").desc(), F.col("id").desc())
    known = groups.select("signature", "id", "n", "shared", "side").join(labels, "id", "left")
    known = known.withColumn("component", F.coalesce("component", "id")).withColumn("place", F.row_number().over(typical))
    ends = known.withColumn("low", F.min("component").over(group)).withColumn("high", F.max("component").over(group))
    ends = ends.withColumn("sides", F.min("side").over(group) * F.max("side").over(group))
    return stored(ends.where("low != high and sides <= 0").select("signature", "id", "n", "shared", "side", "component", "place"), folder)


def _hub_pairs(groups: DataFrame, hubs: int) -> DataFrame:
    """Pairs ``a, b`` of different components, where ``b`` is among the first ``hubs`` sets of a group and ``a`` comes later.

    ``sizes`` is the sum of both sizes.  Pairs that could not be similar, even
    if all shingles that other sets have too were in common, are left out.
    """
    hub = groups.where(F.col("place") <= hubs).select("signature", *[F.col(c).alias(f"hub_{c}") for c in groups.columns[1:]])
    sizes = F.col("n") + F.col("hub_n")
    room = (100 + PERCENT) * F.least("shared", "hub_shared") >= PERCENT * sizes
    other = (F.col("place") > F.col("hub_place")) & (F.col("component") != F.col("hub_component")) & (F.col("side") == -F.col("hub_side"))
    pairs = groups.withColumnRenamed("signature", "of").join(hub, (F.col("of") == F.col("signature")) & other & room)
    return pairs.select(F.col("id").alias("a"), F.col("hub_id").alias("b"), sizes.alias("sizes")).distinct()


def _first_choices(groups: DataFrame) -> DataFrame:
    """Like ``_hub_pairs`` with one hub, but for each set ``a`` only the hub of most of its groups."""
    hub = F.max(F.when(F.col("place") == 1, F.struct("id", "n", "shared", "component"))).over(Window.partitionBy("signature"))
    sizes = F.col("n") + F.col("hub.n")
    room = (100 + PERCENT) * F.least("shared", "hub.shared") >= PERCENT * sizes
    return (
        groups.withColumn("hub", hub)
        .where((F.col("hub.component") != F.col("component")) & room)
        .groupBy(F.col("id").alias("a"), F.col("hub.id").alias("b"), sizes.alias("sizes"))
        .agg(F.count(F.lit(1)).alias("votes"))
        .groupBy("a")
        .agg(F.max_by(F.struct("b", "sizes"), F.struct("votes", "b")).alias("choice"))
        .select("a", "choice.*")
    )
