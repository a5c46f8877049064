"""Mix sources to target weights by exact block quotas.

Documents fall into small random blocks of their source.  A source whose target
is 2.3 times its size is taken twice in full, and the rest of its quota is
filled with blocks in permuted order; the block at the edge is filled document
by document, so a source misses its target by less than one document.

The drawn blocks are then dealt to output shards by a splitting tree.  Each node
draws exactly half of its blocks at random, without replacement, for its left
child: the number that each source contributes then follows the multivariate
hypergeometric distribution, and every block lands in exactly one shard.  Only
block counts pass through the tree; documents move once, to their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import word_count
from ledgerlens.plans.storage import materialize

# Expected documents of one block.
BLOCK_DOCS = 1_000
# Most words of one output shard: about 1 GB of text.
SHARD_WORDS = 200_000_000
# Levels of the splitting tree at least, so that a small mix also comes in shards to be read side by side.
LEAST_LEVELS = 3
# Pieces of a shard that are shuffled apart, about 128 MB of text each.
SHARD_PIECES = 8
# Plans of up to this many sources (one short row each) are sent to every executor.
BROADCAST_SOURCES = 100_000
# No document is repeated more often than this.
MAX_REPEATS = 3
# Source weights, repeated over the sources in code point order.
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from one row ``source, source_size`` each.

    The sources share the total by weight.  No target exceeds ``max_repeats``
    times its source's size; what is above is shared again by weight.  With
    sources in order of size per weight, the capped ones come first, so running
    sums find the share per weight at which all targets add up to the total.
    """
    ordered = sizes.withColumn(
        "place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * max_repeats
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy(cap / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(upto), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0))
    )
    # The first source that its share does not fill up sets the share of all later ones;
    # counting more sources as capped can only lower it.
    level = F.max(F.when(share * F.col("weight") <= cap, share)).over(everything)
    return (
        ordered.withColumn("level", level)
        .withColumn("target", F.least(cap.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "place", F.coalesce("target", cap.cast("double")).alias("target"))
    )


def _deal(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """A shard for every drawn block: at each level half of a node's blocks, drawn at random, go left."""
    draws = draws.withColumn("shard", F.lit(0))
    for level in range(levels):
        order = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + level), "place", "block", "copy"), "place", "block", "copy")
        right = F.row_number().over(order) * 2 > F.count(F.lit(1)).over(Window.partitionBy("shard")) + 1
        draws = draws.withColumn("shard", F.col("shard") * 2 + right.cast("int"))
    return draws


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_docs: int = BLOCK_DOCS,
    shard_words: int = SHARD_WORDS,
    seed: int = 17,
) -> DataFrame:
    """The shards that take each document, one entry per copy.

    Returns ``doc_id, source, size, source_size, target, taken, shards`` with one row
    per document.  ``size`` is its number of words (0 for a null text), and
    ``taken`` the words that the mix takes of it, repeats counted.  A null
    source is a source of its own, last in order.  An empty table gives no
    rows.  The draw depends only on the ids and ``seed``, so reruns agree.
    Rows with the same id are drawn together.
    """
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    totals = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")))
    targets = source_targets(totals.select("source", "source_size"), weights, max_repeats).withColumnRenamed("source", "of")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(
        targets.withColumn("whole", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .join(totals.select("source", "docs"), F.col("of").eqNullSafe(F.col("source")))
        .withColumn("blocks", F.ceil(F.col("docs") / block_docs))
        .drop("source", "docs")
    )
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    # Partitioned by block, so that a large source spreads over all tasks.
    placed = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("block", F.pmod("order", "blocks"))
        .drop("of", "blocks")
        .repartition("place", "block")
    )
    blocks = placed.groupBy("place", "block", "whole", "rest").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("left", F.col("rest") - F.coalesce(F.sum("words").over(before), F.lit(0)))
    copies = F.col("whole") + (F.col("left") > 0).cast("int")
    draws = blocks.where(copies > 0).select("place", "block", "left", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    words = totals.agg(F.sum("source_size")).first()[0] or 0
    dealt = (
        _deal(draws, max(LEAST_LEVELS, int(-(-words // shard_words) - 1).bit_length()), seed)
        .groupBy("place", "block")
        .agg(F.max("left").alias("left"), F.sort_array(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    )
    taken = placed.join(dealt, ["place", "block"], "left")
    # Within a block, documents fill what is left of the quota; one that crosses its end is
    # taken when more than half of it fits.
    within = Window.partitionBy("place", "block").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2 <= F.coalesce("left", F.lit(0))
    n = F.col("whole") + fits.cast("int")
    return taken.withColumn("copies", F.least(n, F.lit(max_repeats))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        F.coalesce(F.slice("shards", F.lit(1), F.col("copies")), F.array().cast("array<int>")).alias("shards"),
    )


def write_mix(docs: DataFrame, mix: DataFrame, path: str, seed: int = 17) -> None:
    """Write the mixed documents, one folder per shard, each of its files in random order."""
    shuffled_rows(docs, mix, seed).drop("position").write.partitionBy("shard").parquet(path)


def shuffled_rows(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """``mixed_rows``, dealt at random to the pieces of their shard and shuffled there."""
    piece = F.pmod("position", F.lit(SHARD_PIECES))
    return mixed_rows(docs, mix, seed).repartition("shard", piece).sortWithinPartitions("shard", piece, "position")


def mixed_rows(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """The documents that the mix takes, a row for each copy, with its shard and random position there."""
    # Ids may be null or repeated. Rows that also agree in source and size are numbered, so that each meets one row of the mix.
    of, chosen = ["__of", "__source", "__size", "__nth"], ["__id", "__from", "__words", "__row"]
    rows = docs.drop("shard", "position").select(
        "*", F.col("doc_id").alias("__of"), F.col("source").alias("__source"), word_count(F.col("text")).alias("__size")
    )
    rows = rows.withColumn("__nth", F.row_number().over(Window.partitionBy(*of[:3]).orderBy(F.xxhash64("text"))))
    copies = mix.select(*[F.col(c).alias(k) for c, k in zip(("doc_id", "source", "size"), chosen, strict=False)], "shards")
    copies = copies.withColumn("__row", F.row_number().over(Window.partitionBy(*chosen[:3]).orderBy("shards")))
    copies = copies.select(*chosen, F.posexplode("shards").alias("__copy", "__shard"))
    rows = rows.join(copies, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(of, chosen, strict=True)])
    position = F.xxhash64(F.lit(seed), "__of", "__copy")
    return rows.select(docs.drop("shard", "position").columns + [F.col("__shard").alias("shard"), position.alias("position")])
