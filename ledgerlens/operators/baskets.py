"""Products that are often ordered together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.storage import materialize

# Products on enough invoices that are sent to every executor; more are joined by shuffle.
BROADCAST_PRODUCTS = 500_000


def bought_together(lines: DataFrame, min_support: float = 1) -> DataFrame:
    """Pairs of products found together on at least ``min_support`` percent of all invoices.

    A pair can only be that frequent when both of its products are, so rare
    products leave the baskets before any pair forms.  What remains in a basket
    is bounded: at 1 percent, no more products can be frequent than 100 times the
    average basket holds.
    """
    items = lines.where(F.col("Invoice").isNotNull() & F.col("StockCode").isNotNull()).select("Invoice", "StockCode").distinct()
    invoices = lines.select(F.count_distinct("Invoice")).first()[0]
    enough = F.col("orders") * 100 >= F.lit(Decimal(str(min_support)) * invoices)
    products = materialize(items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("orders")).where(enough))
    frequent = products.select("StockCode")
    if frequent.count() <= BROADCAST_PRODUCTS:
        frequent, products = F.broadcast(frequent), F.broadcast(products)
    baskets = items.join(frequent, "StockCode").groupBy("Invoice").agg(F.sort_array(F.collect_list("StockCode")).alias("codes"))
    later = F.expr("slice(codes, place + 2, size(codes))")
    pairs = baskets.select("codes", F.posexplode("codes").alias("place", "product_a"))
    pairs = pairs.select("product_a", F.explode(later).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(enough)
    for side in "ab":
        of = products.select(F.col("StockCode").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(of, f"product_{side}")
    share = F.col("orders") * 100.0
    return pairs.select(
        "product_a",
        "product_b",
        "orders",
        (share / invoices).alias("support"),
        (share / F.col("orders_a")).alias("confidence_ab"),
        (share / F.col("orders_b")).alias("confidence_ba"),
        (F.col("orders").cast("double") * invoices / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
    )
