"""A Merkle manifest of a dataset: one digest that stands for every document, and proofs for each.

Every document is a leaf.  Within a source, leaves ascend by id, and each run of
16 neighbours becomes one node, whose digest is that of its children's digests,
until a single node stands for the source; the sources form one more tree above
that.  The place of a leaf is written as a path of hexadecimal digits, one for
each level from the root, so the children of a node are the paths one digit
longer.

The manifest stores each node under its own digest, as a record of its
children.  A proof starts at the root digest and follows the digits of a path
from record to record, keeping the children that it does not enter.  All leaves
of a run share their way down, so it is walked once for the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored
from ledgerlens.llm.ordering import numbered
from ledgerlens.plans.storage import remove_own, workspace

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
HEX = "0123456789ABCDEF"
# Sources up to this number are sent to every executor to be joined; more are shuffled.
BROADCAST_SOURCES = 100_000
# Records of a level that can hold no more than this many nodes (about 1 kB each) are sent to every
# executor, so that the few nodes that all paths enter are no hot keys of a shuffle.
BROADCAST_NODES = 4_096


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest() -> Column:
    """The digest of a document row: every field with its length, ``-`` for null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def _digits(count: Column) -> Column:
    """Levels of a tree over ``count`` nodes: hexadecimal digits of the last node's place."""
    return F.when(count > 1, F.length(F.hex(count - 1))).otherwise(0)


def _path(place: Column, count: Column) -> Column:
    return F.lpad(F.hex(place), _digits(count), F.lit("0"))


def _placed_leaves(docs: DataFrame, steps: str) -> tuple[DataFrame, int]:
    """``doc_id, path, leaf`` of every row, and the digits that lead to a source."""
    # A null source sorts before every text, the empty one included.
    source = F.coalesce(F.concat(F.lit("+"), "source"), F.lit(""))
    leaves = stored(docs.select("doc_id", source.alias("source"), leaf_digest().alias("leaf")), steps)
    leaves = numbered(leaves, ["source", "doc_id", "leaf"], steps)
    sources = leaves.groupBy("source").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = numbered(sources, ["source"], steps).withColumnRenamed("position", "place")
    count = sources.count()
    if count <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    path = F.concat(_path(F.col("place"), F.lit(count)), _path(F.col("position") - F.col("first"), F.col("size")))
    return leaves.join(sources, "source").select("doc_id", path.alias("path"), "leaf"), len(f"{count - 1:x}") if count > 1 else 0


def write_manifest(docs: DataFrame, folder: str) -> None:
    """Write the manifest of ``docs`` to the new ``folder``.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns do not
    count.  Null and empty fields differ.  Repeated ids are leaves next to each
    other, in the order of their digests.  The root of an empty table is null.

    The folder gets ``leaves`` (the path and digest of every document),
    ``nodes/<level>`` (digest and children of each node, the root at level 0)
    and ``root``.
    """
    spark = docs.sparkSession
    steps = workspace(spark, "manifest-steps")
    placed, source_digits = _placed_leaves(docs, steps)
    placed.write.parquet(f"{folder}/leaves")
    leaves = spark.read.schema(placed.schema).parquet(f"{folder}/leaves")
    lengths = {r.digits for r in leaves.select(F.length("path").alias("digits")).distinct().collect()}
    levels = max(lengths, default=0)
    nodes = _of_length(leaves, levels)
    for level in reversed(range(levels)):
        child = F.struct(F.right("path", F.lit(1)).alias("digit"), "digest")
        runs = nodes.groupBy(F.substring("path", 1, level).alias("path")).agg(F.sort_array(F.collect_list(child)).alias("run"))
        runs = runs.select("path", F.col("run.digest").alias("children"))
        runs = stored(runs.withColumn("digest", digest(F.array_join("children", ""))), steps)
        # Equal subtrees, which only repeated rows can have, are one record.
        runs.select("digest", "children").dropDuplicates(["digest"]).write.parquet(f"{folder}/nodes/{level}")
        nodes = runs.select("path", "digest")
        if level in lengths:
            nodes = nodes.union(_of_length(leaves, level))
    root = nodes.agg(F.max("digest").alias("root"))
    root.select("root", F.lit(levels).alias("levels"), F.lit(source_digits).alias("source_digits")).write.parquet(f"{folder}/root")
    remove_own(spark, steps)


def _of_length(leaves: DataFrame, digits: int) -> DataFrame:
    return leaves.where(F.length("path") == digits).select("path", F.col("leaf").alias("digest"))


def _descend(runs: DataFrame, folder: str, root: str, levels: int, source_digits: int) -> DataFrame:
    """Walk from the root to the last node of each path in ``runs``.

    Adds that node's ``children``, the ``subroot`` on the way, and ``segments``:
    the children before and after the entered one, from the root downwards.
    """
    segment = "array<struct<before:string,after:string>>"
    state = runs.select(
        "run",
        F.lit(root).alias("node"),
        F.array().cast(segment).alias("segments"),
        F.lit(None).cast("array<string>").alias("found"),
        F.lit(None).cast("string").alias("subroot"),
    )
    for level in range(levels):
        records = runs.sparkSession.read.schema("digest string, children array<string>").parquet(f"{folder}/nodes/{level}")
        if len(HEX) ** level <= BROADCAST_NODES:
            records = F.broadcast(records)
        depth = F.length("run")
        at = F.instr(F.lit(HEX), F.substring("run", level + 1, 1))
        before = F.array_join(F.slice("children", F.lit(1), at - 1), "")
        after = F.array_join(F.slice("children", at + 1, F.lit(len(HEX))), "")
        entered = F.array(F.struct(before.alias("before"), after.alias("after")))
        inside = F.lit(level == source_digits) & (depth >= level)
        state = state.join(records, F.col("node") == F.col("digest"), "left").select(
            "run",
            # A path that has ended goes on under its own text, which is no digest, and so in many partitions.
            F.when(depth > level, F.get("children", at - 1)).otherwise(F.col("run")).alias("node"),
            F.when(depth > level, F.concat("segments", entered)).otherwise(F.col("segments")).alias("segments"),
            F.when(depth == level, F.col("children")).otherwise(F.col("found")).alias("found"),
            F.when(inside, F.col("node")).otherwise(F.col("subroot")).alias("subroot"),
        )
    return state.select("run", "segments", F.col("found").alias("children"), "subroot")


def verify_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Check ``docs``, as they are now, against the manifest in ``folder``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``
    for every row: ``leaf`` is the document's digest in the manifest,
    ``proof_sha256`` that of its proof (the siblings from its own level up to
    the root), and ``folded_root`` the root that follows from the document as it
    is now and that proof.  It equals ``root`` only for an unchanged document.

    A changed document is found by its id; of repeated ids, the first leaf
    counts.  A row that the manifest does not know is not verified, and its
    other columns but ``root`` are null.
    """
    spark: SparkSession = docs.sparkSession
    top = spark.read.parquet(f"{folder}/root").first()
    leaves = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, path string, leaf string").parquet(f"{folder}/leaves")
    now = docs.select("doc_id", leaf_digest().alias("now"))
    same = leaves.groupBy(F.col("leaf").alias("now")).agg(F.min("path").alias("same_path"))
    by_id = leaves.where("doc_id is not null").groupBy(F.col("doc_id").cast("string").alias("id"))
    by_id = by_id.agg(F.min(F.struct("path", "leaf")).alias("known"))
    # Rows without an id are spread by their digest, which is no id.
    now = now.join(same, "now", "left").withColumn("id", F.coalesce(F.col("doc_id").cast("string"), "now"))
    known = now.join(by_id, "id", "left").select(
        "doc_id",
        "now",
        F.coalesce("same_path", "known.path").alias("path"),
        F.when(F.col("same_path").isNotNull(), F.col("now")).otherwise(F.col("known.leaf")).alias("leaf"),
    )
    known = known.withColumn("run", F.when(F.length("path") > 0, F.expr("left(path, length(path) - 1)")).otherwise(F.col("now")))
    runs = leaves.where(F.length("path") > 0).select(F.expr("left(path, length(path) - 1)").alias("run")).distinct()
    ways = _descend(runs, folder, top.root, top.levels, top.source_digits)

    at = F.instr(F.lit(HEX), F.right("path", F.lit(1)))
    before = F.array_join(F.slice("children", F.lit(1), at - 1), "")
    after = F.array_join(F.slice("children", at + 1, F.lit(len(HEX))), "")
    own = F.array(F.struct(before.alias("before"), after.alias("after")))
    proof = F.when(F.length("path") > 0, F.concat(own, F.reverse("segments"))).when(F.length("path") == 0, F.slice(own, 1, 0))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("proof", F.col("now"), lambda acc, s: digest(F.concat(s["before"], acc, s["after"])))
    return known.join(ways, "run", "left").withColumn("proof", proof).select(
        "doc_id",
        "leaf",
        F.coalesce("subroot", "leaf").alias("subroot"),
        F.lit(top.root).alias("root"),
        digest(siblings).alias("proof_sha256"),
        folded.alias("folded_root"),
        F.coalesce(folded == F.lit(top.root), F.lit(False)).alias("verified"),
    )
