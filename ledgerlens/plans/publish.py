"""Publishing the Pareto report as two named datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.pareto import DEFAULT_FRACTION, ranked_products, segment_summary, top_detail
from ledgerlens.plans.storage import materialize, stored_table

DETAIL_NAME = "Pareto_Detail"
SUMMARY_NAME = "Pareto_Summary"


def publish_report(
    spark: SparkSession, table, out_dir: str, fraction: float = DEFAULT_FRACTION, fmt: str = "parquet"
) -> DataFrame:
    """Write the top-segment detail and the segment summary under ``out_dir``; return (name, rows).

    ``table`` is the stored table's path or a DataFrame of it; a path that
    was never written fails before anything is written.  Products are ranked
    once and materialised, so both datasets describe the same table state.
    ``fmt`` is ``parquet`` or ``csv`` (with a header row, no index column).
    """
    lines = stored_table(spark, table)
    ranked = materialize(ranked_products(lines, fraction))
    counts = []
    for name, df in ((DETAIL_NAME, top_detail(ranked, fraction)), (SUMMARY_NAME, segment_summary(ranked))):
        path = f"{out_dir.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
            written = spark.read.option("header", "true").csv(path)
        else:
            writer.parquet(path)
            written = spark.read.parquet(path)
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "name string, rows bigint")
