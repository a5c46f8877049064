"""Approximate product reports for tables too large for exact global answers.

Each keeps the exact parts exact and approximates only where an exact
answer needs a global sort or a large distinct set:

- ``approx_pareto_cutoff``: the top-segment revenue threshold from a
  quantile sketch instead of a global ranking;
- ``approx_product_orders``: distinct orders per product from HyperLogLog
  sketches, exact where the estimate is small;
- ``approx_top_products``: heavy hitters from one aggregation with map-side
  combining, filtered by share.
"""

from __future__ import annotations

from decimal import ROUND_CEILING, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import percent_of
from ledgerlens.plans.storage import materialize

# Rank accuracy of the quantile sketch: its rank error is at most 1/ACCURACY of the rows.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.02
# Products whose estimated order count is below this get an exact count.  It lies ten standard
# deviations above 100, so products with fewer than 100 orders are always exact.
EXACT_BELOW = 120
# Products of that kind above which the exact pass shuffle-joins instead of broadcasting.
BROADCAST_LIMIT = 250_000
# A product with more than one in so many of all orders never enters that shuffle.
FREQUENT_PART = 10_000


def _revenue_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("StockCode").agg(F.sum("LineRevenue").alias("rev"))


def approx_pareto_cutoff(lines: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Products, cut, a sketched revenue threshold, and exact count and share at or above it.

    The threshold is the sketch's quantile at the cut's position, so its rank
    is within N / ``QUANTILE_ACCURACY`` of the cut; no global sort runs.
    """
    products = materialize(_revenue_per_product(lines))
    n = products.count()
    if n == 0:
        spark = lines.sparkSession
        return spark.createDataFrame(
            [(0, 0, None, 0, None)], "products bigint, cut bigint, threshold double, top_products bigint, top_share double"
        )
    cut = int((Decimal(str(fraction)) * n).to_integral_value(rounding=ROUND_CEILING))
    position = max(1, n - cut + 1)
    p = min(1.0, max(0.0, (position - 0.5) / n))
    threshold = products.agg(
        F.percentile_approx(F.col("rev").cast("double"), p, QUANTILE_ACCURACY).alias("t")
    ).first()["t"]
    rev = F.col("rev")
    within = rev.cast("double") >= F.lit(threshold)
    return products.agg(
        F.lit(n).cast("long").alias("products"),
        F.lit(cut).cast("long").alias("cut"),
        F.lit(threshold).cast("double").alias("threshold"),
        F.count_if(within).cast("long").alias("top_products"),
        percent_of(F.coalesce(F.sum(F.when(within, rev)), F.lit(Decimal(0))), F.sum(rev)).alias("top_share"),
    )


def approx_product_orders(lines: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per product, an estimate of its distinct invoices.

    Sketches are merged map-side, so the hot product costs no more than any
    other.  Products whose estimate is below ``exact_below`` are recounted
    exactly over their own lines, which excludes the hot product; the list
    of those products is broadcast only when its size is checked to be under
    ``BROADCAST_LIMIT``, otherwise joined by shuffle.  Before that shuffle the
    lines of frequent products go, of which there are at most
    ``FREQUENT_PART``, so no product fills a task.
    """
    estimates = materialize(
        lines.groupBy("StockCode").agg(F.approx_count_distinct("Invoice", rsd).cast("long").alias("estimate"))
    )
    small = estimates.where(F.col("estimate") < exact_below).select("StockCode")
    pairs = lines.select("StockCode", "Invoice")
    if small.count() <= BROADCAST_LIMIT:
        small = F.broadcast(small)
    else:
        least = max(exact_below, estimates.agg(F.sum("estimate")).first()[0] / FREQUENT_PART)
        frequent = estimates.where(F.col("estimate") > least).select("StockCode")
        pairs = pairs.join(F.broadcast(frequent), "StockCode", "left_anti")
    exact = (
        pairs.join(small, "StockCode", "left_semi")
        .groupBy("StockCode")
        .agg(F.count_distinct("Invoice").cast("long").alias("exact"))
    )
    return estimates.join(exact, "StockCode", "left").select(
        "StockCode", F.coalesce("exact", "estimate").cast("long").alias("ApproxOrders")
    )


def approx_top_products(lines: DataFrame, share: float = 1.0) -> DataFrame:
    """Products holding at least ``share`` percent of revenue, with their revenue.

    One aggregation: each task sums its lines per product before the
    shuffle, so the hot product travels as one partial sum per task.  The
    sums are exact, so the listing is exactly the products at or above the
    share.  Empty when total revenue is zero.
    """
    per = materialize(_revenue_per_product(lines))
    total = per.agg(F.sum("rev")).first()[0]
    if total is None or total <= 0:
        return per.where(F.lit(False)).select("StockCode", F.col("rev").cast("double").alias("ApproxRevenue"))
    limit = Decimal(str(share)) * total
    return per.where(F.col("rev") * F.lit(Decimal(100)) >= F.lit(limit)).select(
        "StockCode", F.col("rev").cast("double").alias("ApproxRevenue")
    )
