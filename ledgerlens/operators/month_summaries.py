"""Profiles of any range of months, from one small stored row per month.

Lines, revenue and dates of a range follow from those of its months.  Distinct
customers, products and countries don't, since one can occur in several months,
so each month keeps a sketch of them: the smallest hashes of its values.  The
union of such sketches is the sketch of the whole range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money, month_text

COUNTED = {"Customers": "CustomerID", "Products": "StockCode", "Countries": "Country"}
# A sketch keeps 2 to this power hashes (8 bytes each).  Up to that many distinct values are counted
# exactly; beyond, the standard error is 0.8%.
SKETCH_SIZE = 14


def write_month_summaries(lines: DataFrame, path: str) -> None:
    """Write one row per month with a dated line to the new dataset ``path``.

    A month's row depends on its own lines only, so new months can be appended.
    """
    # Sketches skip empty text, which is a value here, so every value gets a sign in front.
    sketches = [F.theta_sketch_agg(F.concat(F.lit("="), c), SKETCH_SIZE).alias(name) for name, c in COUNTED.items()]
    months = lines.where("InvoiceDate is not null").groupBy(month_text(F.col("InvoiceDate")).alias("month"))
    summaries = months.agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.sum("LineRevenue").cast("decimal(38,4)").alias("Revenue"),
        F.min("InvoiceDate").alias("DateFrom"),
        F.max("InvoiceDate").alias("DateTo"),
        *sketches,
    )
    summaries.write.parquet(path)


def month_range_profile(spark: SparkSession, path: str) -> DataFrame:
    """The profile of every range of months that starts and ends with a month of the summaries in ``path``."""
    months = spark.read.parquet(path)
    # One row per month, so all ranges together stay small.
    starts, ends = months.select(F.col("month").alias("first_month")), months.select(F.col("month").alias("last_month"))
    ranges = starts.join(ends, F.col("first_month") <= F.col("last_month"))
    inside = ranges.join(months, F.col("month").between(F.col("first_month"), F.col("last_month")))
    distinct = [
        F.round(F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_SIZE))).cast("long").alias(name) for name in COUNTED
    ]
    return inside.groupBy("first_month", "last_month").agg(
        F.sum("Transactions").alias("Transactions"),
        *distinct,
        money(F.sum("Revenue")).alias("Revenue"),
        F.min("DateFrom").alias("DateFrom"),
        F.max("DateTo").alias("DateTo"),
    )
