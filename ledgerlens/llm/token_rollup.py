"""Token totals that follow changes instead of recounting the corpus.

A change is a signed text: +1 adds a document, -1 takes one away, and a revised
document is its old text with -1 and its new text with +1.  Token counts add up,
so a batch of changes becomes a few signed totals by source, language and
tokenizer version.  Each batch writes its totals to a folder named for the
batch, replacing what an earlier attempt left, so a batch that runs twice
counts once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.shipping import ship_by_value

ship_by_value(__name__)

# How the vocabulary's texts are cut before byte pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def load_ranks(path: str):
    """The tokenizer of a rank file: one base64 token and its rank on each line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def count_tokens(name: str):
    """A mapInArrow function that replaces the text of (source, lang, sign, text) by its token count.

    ``name`` is the vocabulary as shipped with ``SparkContext.addFile``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_ranks(SparkFiles.get(name))
        for batch in batches:
            counts = [len(tokenizer.encode_ordinary(t.as_py())) for t in pc.fill_null(batch.column(3), "")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(counts, pa.int64())], names=["source", "lang", "sign", "tokens"]
            )

    return run


def batch_totals(changes: DataFrame, tokenizer_file: str, tokenizer: str) -> DataFrame:
    """Signed documents and tokens of a batch by source, language and tokenizer version.

    ``changes`` has ``source, lang, text`` and ``sign``: 1 or -1.  A null text
    has no tokens; null sources and languages are keys of their own; a null
    sign counts as an insert.
    """
    spark = changes.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    sign = F.coalesce(F.col("sign"), F.lit(1)).cast("long")
    counted = changes.select("source", "lang", sign.alias("sign"), "text").mapInArrow(
        count_tokens(tokenizer_file.rsplit("/", 1)[-1]), "source string, lang string, sign long, tokens long"
    )
    return (
        counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer"))
        .agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    )


def commit_batch(changes: DataFrame, path: str, batch: int, tokenizer_file: str, tokenizer: str) -> None:
    """Add a batch of changes to the rollup at ``path``; committing the same batch again replaces it."""
    batch_totals(changes, tokenizer_file, tokenizer).write.mode("overwrite").parquet(
        f"{path.rstrip('/')}/tokenizer={tokenizer}/batch={int(batch)}"
    )


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current documents and tokens by source, language and tokenizer version; groups left empty are gone."""
    deltas = spark.read.schema(TOTALS).option("recursiveFileLookup", "true").parquet(path)
    return (
        deltas.groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0 or tokens != 0")
    )
