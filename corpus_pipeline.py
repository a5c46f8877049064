"""From raw documents to a training mix, in stages that each keep working on what the last one kept.

``run`` writes every stage's result as Parquet under the session's shared
folder and reads it again for the next stage, so a lost executor never repeats
an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.contamination import find_leaks
from ledgerlens.llm.exact_dedup import exact_duplicates
from ledgerlens.llm.frames import only_ids, without_ids
from ledgerlens.llm.mixing import mix_sources, shuffled_rows
from ledgerlens.llm.quality import score_quality
from ledgerlens.llm.shingle_join import similar_documents
from ledgerlens.plans.storage import materialize, workspace
from ledgerlens.plans.tables import read_named

# Documents whose chance of good quality is lower go.
LEAST_QUALITY = 0.5
# Documents whose chance of toxic language is at least this go.
TOXIC = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier finds bad or toxic."""
    scores = score_quality(docs, read_named(spark, sf_dir, "labels"))
    rejected = (F.col("quality") < LEAST_QUALITY) | (F.col("toxic") >= TOXIC)
    return without_ids(docs, materialize(scores.where(rejected).select("doc_id")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts, and one row of it."""
    kept = without_ids(docs, materialize(exact_duplicates(docs).where("not kept").select("doc_id")))
    repeated = materialize(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    return without_ids(kept, repeated).union(only_ids(kept, repeated).dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of similar texts."""
    return without_ids(docs, materialize(similar_documents(docs).where("component_id != doc_id").select("doc_id")))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = find_leaks(docs, read_named(spark, sf_dir, "benchmark"))
    return without_ids(docs, materialize(leaks.select("doc_id").distinct()))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each copy that the source weights take, shuffled within its shard."""
    return shuffled_rows(docs, mix_sources(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs, folder = read_named(spark, sf_dir, "documents"), workspace(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
