"""Pareto analysis of products by revenue, and the reports derived from it.

Every function takes the stored sales lines and ranks products with
``rank_by_measure``, whose windows are partitioned, so no step funnels all
products through one task.  Windows see unrounded revenue; money is rounded
only in the final projection, as decimal, then shown as a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import cut_count, money, percent_of, segment_labels
from ledgerlens.operators.ranking import PRODUCT_FIGURES, product_revenue, rank_by_measure, rank_within_groups

DEFAULT_FRACTION = 0.10
# Products up to which the product -> segment table is broadcast to line-level joins.
SEGMENT_BROADCAST_LIMIT = 1_000_000
# First day of the second trading year; earlier dates belong to the first.
SECOND_YEAR_START = "2010-12-01 00:00:00"


# Figures for reports that use revenue alone, and for those that leave out the description.
REVENUE = ("TotalRevenue",)
NUMBERS = ("TotalUnitsSold", "TotalRevenue", "NumberOfOrders")


def _with_shares(ranked: DataFrame, fraction: float) -> DataFrame:
    top, rest = segment_labels(fraction)
    return ranked.withColumns(
        {
            "RevenuePct": percent_of(F.col("TotalRevenue"), F.col("GrandRevenue")),
            "CumulativeRevenuePct": percent_of(F.col("RunningRevenue"), F.col("GrandRevenue")),
            "ParetoSegment": F.when(
                F.col("RevenueRank") <= cut_count(F.col("ProductCount"), fraction), F.lit(top)
            ).otherwise(F.lit(rest)),
        }
    )


def ranked_products(
    lines: DataFrame,
    fraction: float = DEFAULT_FRACTION,
    buckets: int | None = None,
    figures: tuple[str, ...] = PRODUCT_FIGURES,
) -> DataFrame:
    """Product aggregate with rank, shares and segment, all unrounded.

    Columns: the product aggregate, ``RevenueRank``, ``Position``,
    ``RunningRevenue``, ``GreaterRevenue``, ``ProductCount``,
    ``GrandRevenue``, ``RevenuePct``, ``CumulativeRevenuePct`` and
    ``ParetoSegment`` (top when rank <= ceil(fraction x products)).
    """
    ranked = rank_by_measure(product_revenue(lines, figures=figures), "TotalRevenue", "StockCode", buckets)
    return _with_shares(ranked, fraction)


def ranked_products_by(
    lines: DataFrame, group: str, fraction: float = DEFAULT_FRACTION, figures: tuple[str, ...] = PRODUCT_FIGURES
) -> DataFrame:
    """The columns of ``ranked_products`` within each value of ``group``, which leads the columns.

    One aggregation over the lines yields every (group, product) row, and the
    ranking runs within groups, so counts, shares and segments are relative
    to the group's own products.
    """
    ranked = rank_within_groups(product_revenue(lines, by=(group,), figures=figures), group, "TotalRevenue", "StockCode")
    return _with_shares(ranked, fraction)


def _detail_exprs() -> list[Column]:
    return [
        F.col("RevenueRank"),
        F.col("StockCode"),
        F.col("ProductDescription"),
        F.col("TotalUnitsSold"),
        money(F.col("TotalRevenue"), 2).alias("TotalRevenue"),
        F.col("NumberOfOrders"),
        F.round(F.col("RevenuePct"), 4).alias("Revenue %"),
        F.round(F.col("CumulativeRevenuePct"), 4).alias("Cumulative Revenue %"),
        F.col("ParetoSegment"),
    ]


def detail_columns(ranked: DataFrame, *more: str) -> DataFrame:
    """The nine display columns of the Pareto detail, rounded for output, and any ``more`` of ``ranked``."""
    return ranked.select(*_detail_exprs(), *more)


def pareto_ranking(lines: DataFrame, fraction: float = DEFAULT_FRACTION, buckets: int | None = None) -> DataFrame:
    """Every product ranked by revenue with its share, running share and segment."""
    return detail_columns(ranked_products(lines, fraction, buckets)).orderBy("RevenueRank", "StockCode")


def top_detail(ranked: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    top, _ = segment_labels(fraction)
    return detail_columns(ranked.where(F.col("ParetoSegment") == top)).orderBy("RevenueRank", "StockCode")


def pareto_top_detail(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Top-segment products only; shares stay relative to all products."""
    return top_detail(ranked_products(lines, fraction), fraction)


def segment_summary(ranked: DataFrame) -> DataFrame:
    """Per segment: product count, revenue, share, units and (product, invoice) orders.

    Sums run over unrounded values and are rounded once.  ``SegmentOrders``
    adds the per-product order counts, so an invoice counts once per product.
    """
    agg = ranked.groupBy("ParetoSegment").agg(
        F.count(F.lit(1)).cast("long").alias("ProductCount"),
        F.sum("TotalRevenue").alias("_rev"),
        F.first("GrandRevenue").alias("_total"),
        F.sum("TotalUnitsSold").cast("long").alias("SegmentUnitsSold"),
        F.sum("NumberOfOrders").cast("long").alias("SegmentOrders"),
    )
    return agg.select(
        "ParetoSegment",
        "ProductCount",
        money(F.col("_rev"), 2).alias("SegmentRevenue"),
        F.round(percent_of(F.col("_rev"), F.col("_total")), 2).alias("SegmentRevenuePct (%)"),
        "SegmentUnitsSold",
        "SegmentOrders",
    ).orderBy(F.desc("ParetoSegment"))


def pareto_summary(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """One row per non-empty segment, top segment first."""
    return segment_summary(ranked_products(lines, fraction, figures=NUMBERS))


def pareto_curve(lines: DataFrame) -> DataFrame:
    """Chart data: position, product, revenue (bars) and cumulative share (line)."""
    return (
        ranked_products(lines, figures=REVENUE)
        .select(
            "Position",
            "StockCode",
            money(F.col("TotalRevenue"), 2).alias("TotalRevenue"),
            F.round(F.col("CumulativeRevenuePct"), 4).alias("Cumulative Revenue %"),
        )
        .orderBy("Position")
    )


def slice_by(df: DataFrame, selections: dict) -> DataFrame:
    """Keep rows whose columns take one of the chosen values; nothing is re-ranked."""
    for column, values in selections.items():
        df = df.where(F.col(f"`{column}`").isin(list(values)))
    return df


def flag_bulk_orders(ranked: DataFrame, max_orders: int = 1, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Mark top-segment products whose revenue comes from at most ``max_orders`` orders."""
    top, _ = segment_labels(fraction)
    return ranked.withColumn(
        "IsBulkOutlier", (F.col("ParetoSegment") == top) & (F.col("NumberOfOrders") <= max_orders)
    )


def segment_table(ranked: DataFrame) -> tuple[DataFrame, bool]:
    """(product -> segment table, whether it is broadcast).

    It has one row per product, so it is broadcast only when counted under
    ``SEGMENT_BROADCAST_LIMIT``; larger tables are joined by shuffle, after
    the caller has aggregated its lines per product.
    """
    segments = ranked.select("StockCode", "ParetoSegment")
    if segments.count() <= SEGMENT_BROADCAST_LIMIT:
        return F.broadcast(segments), True
    return segments, False


def revenue_pivot(lines: DataFrame, rows=("Country",), column: str = "ParetoSegment", values=None, measure: str = "LineRevenue") -> DataFrame:
    """Revenue, or another ``measure``, per row group and segment, as a pivot table (exact sums rounded to 2).

    Lines are summed per (row group, product) first, so the join with the
    segments moves one row per pair, and a product holding many lines
    collapses before any shuffle.
    """
    ranked = ranked_products(lines, figures=REVENUE)
    if values is None:
        values = list(segment_labels(DEFAULT_FRACTION))
    keys = [c for c in dict.fromkeys([*rows, column]) if c in lines.columns and c != "StockCode"]
    per_product = lines.groupBy(*keys, "StockCode").agg(F.sum(measure).alias("_rev"))
    joined = per_product.join(segment_table(ranked)[0], "StockCode")
    return joined.groupBy(*rows).pivot(column, list(values)).agg(F.round(F.sum("_rev"), 2).cast("double"))


def segment_customer_reach(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per segment: distinct customers, distinct invoices and lines.

    With a broadcast segment table the lines are tagged where they lie and
    counted in one pass.  Otherwise each count starts from pairs deduplicated
    per product, so the join never shuffles a product's raw lines.
    """
    segments, broadcast = segment_table(ranked_products(lines, fraction, figures=REVENUE))
    if broadcast:
        return lines.join(segments, "StockCode").groupBy("ParetoSegment").agg(
            F.count_distinct("CustomerID").cast("long").alias("Customers"),
            F.count_distinct("Invoice").cast("long").alias("Invoices"),
            F.count(F.lit(1)).cast("long").alias("Lines"),
        )

    def distinct_per_segment(column: str, name: str) -> DataFrame:
        pairs = lines.select("StockCode", column).distinct().join(segments, "StockCode")
        return pairs.groupBy("ParetoSegment").agg(F.count_distinct(column).cast("long").alias(name))

    counts = (
        lines.groupBy("StockCode")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(segments, "StockCode")
        .groupBy("ParetoSegment")
        .agg(F.sum("_n").cast("long").alias("Lines"))
    )
    return (
        distinct_per_segment("CustomerID", "Customers")
        .join(distinct_per_segment("Invoice", "Invoices"), "ParetoSegment")
        .join(counts, "ParetoSegment")
        .select("ParetoSegment", "Customers", "Invoices", "Lines")
    )


def customer_segment_mix(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Per customer: total spend, spend on top-segment products and its share.

    Lines are summed per (customer, product) before the segment join.
    """
    top, _ = segment_labels(fraction)
    segments, _ = segment_table(ranked_products(lines, fraction, figures=REVENUE))
    per_product = lines.groupBy("CustomerID", "StockCode").agg(F.sum("LineRevenue").alias("_rev"))
    joined = per_product.join(segments, "StockCode")
    is_top = F.col("ParetoSegment") == top
    agg = joined.groupBy("CustomerID").agg(
        F.sum("_rev").alias("_total"),
        F.coalesce(F.sum(F.when(is_top, F.col("_rev"))), F.lit(Decimal(0))).alias("_top"),
    )
    return agg.select(
        "CustomerID",
        money(F.col("_total"), 2).alias("TotalRevenue"),
        money(F.col("_top"), 2).alias("TopRevenue"),
        F.round(percent_of(F.col("_top"), F.col("_total")), 4).alias("top_share"),
    )


def single_order_products(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Products whose lines all carry one invoice, with their rank and segment."""
    ranked = ranked_products(lines, fraction, figures=NUMBERS).where(F.col("NumberOfOrders") == 1)
    invoices = lines.groupBy("StockCode").agg(
        F.min("Invoice").alias("Invoice"), F.max("Invoice").alias("_last")
    ).where(F.col("Invoice") == F.col("_last"))
    return ranked.join(invoices, "StockCode").select(
        "StockCode",
        "Invoice",
        "TotalUnitsSold",
        money(F.col("TotalRevenue"), 2).alias("TotalRevenue"),
        "RevenueRank",
        "ParetoSegment",
    )


def concentration_curve_points(lines: DataFrame, fractions=(0.01, 0.05, 0.10, 0.20, 0.50)) -> DataFrame:
    """For each top fraction f: cut = ceil(f x products), products and revenue share within it."""
    ranked = rank_by_measure(product_revenue(lines, figures=REVENUE))
    aggs = [F.first("ProductCount").alias("_n"), F.first("GrandRevenue").alias("_total")]
    for i, f in enumerate(fractions):
        within = F.col("RevenueRank") <= cut_count(F.col("ProductCount"), f)
        aggs.append(F.count_if(within).alias(f"_k{i}"))
        aggs.append(F.sum(F.when(within, F.col("TotalRevenue"))).alias(f"_r{i}"))
    totals = ranked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(f)).alias("fraction"),
                F.coalesce(cut_count(F.col("_n"), f), F.lit(0)).cast("long").alias("cut"),
                F.col(f"_k{i}").cast("long").alias("top_products"),
                percent_of(F.coalesce(F.col(f"_r{i}"), F.lit(Decimal(0))), F.col("_total")).alias("revenue_share"),
            )
            for i, f in enumerate(fractions)
        ]
    )
    return totals.select(F.inline(rows))


def _threshold_reached(prior: Column, total: Column, threshold: float) -> Column:
    """True while the products before this one hold less than ``threshold`` percent."""
    t = F.lit(Decimal(str(threshold)))
    return prior * F.lit(Decimal(100)) < t * total


def revenue_share_cutoff(lines: DataFrame, thresholds=(50, 80, 95)) -> DataFrame:
    """Fewest top products that together hold each threshold percent of revenue.

    k is the number of positions whose preceding running revenue is still
    below the threshold, which does not depend on how ties are ordered.
    """
    ranked = rank_by_measure(product_revenue(lines, figures=REVENUE))
    prior = F.col("RunningRevenue") - F.col("TotalRevenue")
    total = F.col("GrandRevenue")
    aggs = [F.first("ProductCount").alias("_n"), F.first("GrandRevenue").alias("_total")]
    for i, t in enumerate(thresholds):
        needed = _threshold_reached(prior, total, t)
        aggs.append(F.count_if(needed).alias(f"_k{i}"))
        aggs.append(F.max(F.when(needed, F.col("RunningRevenue"))).alias(f"_r{i}"))
    totals = ranked.agg(*aggs)
    positive = F.col("_total") > 0
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.when(positive, F.col(f"_k{i}")).cast("long").alias("products_needed"),
                F.when(positive, percent_of(F.col(f"_k{i}"), F.col("_n"))).alias("product_share"),
                F.when(
                    positive, percent_of(F.coalesce(F.col(f"_r{i}"), F.lit(Decimal(0))), F.col("_total"))
                ).alias("revenue_share"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return totals.select(F.inline(rows))


def abc_classification(lines: DataFrame, a_limit: float = 80, b_limit: float = 95) -> DataFrame:
    """Class A, B or C by the revenue share of all strictly larger products."""
    ranked = rank_by_measure(product_revenue(lines, figures=REVENUE))
    prior = percent_of(F.col("GreaterRevenue"), F.col("GrandRevenue"))
    return ranked.select(
        "StockCode",
        money(F.col("TotalRevenue"), 2).alias("TotalRevenue"),
        prior.alias("prior_share"),
        F.when(prior.isNull(), F.lit(None).cast("string"))
        .when(_threshold_reached(F.col("GreaterRevenue"), F.col("GrandRevenue"), a_limit), F.lit("A"))
        .when(_threshold_reached(F.col("GreaterRevenue"), F.col("GrandRevenue"), b_limit), F.lit("B"))
        .otherwise(F.lit("C"))
        .alias("class"),
    )


def revenue_concentration_index(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Gini coefficient, Herfindahl index and top-segment share of product revenue.

    With x ascending, sum(i x_i) = (n + 1) T - sum(p x) where p is the
    descending position, so the descending ranking serves the Gini too.
    """
    ranked = ranked_products(lines, fraction, figures=REVENUE)
    top, _ = segment_labels(fraction)
    x = F.col("TotalRevenue").cast("double")
    agg = ranked.agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.sum(F.col("Position").cast("double") * x).alias("_px"),
        F.sum("TotalRevenue").alias("_t"),
        F.sum(F.when(F.col("ParetoSegment") == top, F.col("TotalRevenue"))).alias("_top"),
        F.sum(x * x).alias("_sq"),
    )
    n = F.col("products").cast("double")
    t = F.col("_t").cast("double")
    valid = (F.col("products") > 0) & (F.col("_t") > 0)
    asc_sum = (n + 1) * t - F.col("_px")
    return agg.select(
        "products",
        F.when(valid, 2 * asc_sum / (n * t) - (n + 1) / n).alias("gini"),
        F.when(valid, F.col("_sq") / (t * t)).alias("hhi"),
        F.when(valid, percent_of(F.coalesce(F.col("_top"), F.lit(Decimal(0))), F.col("_t"))).alias("top_share"),
    )


def pareto_by_year(lines: DataFrame, fraction: float = DEFAULT_FRACTION, split: str = SECOND_YEAR_START) -> DataFrame:
    """Pareto detail per trading year (``year`` 1 before ``split``, 2 from it).

    Lines without a date belong to neither year.  Each year is ranked on its
    own, so shares and segments are relative to that year's products; both
    years come from one aggregation and one ranking within years.
    """
    boundary = F.lit(split).cast("timestamp_ntz")
    date = F.col("InvoiceDate")
    dated = lines.where(date.isNotNull()).withColumn(
        "year", F.when(date < boundary, F.lit(1)).otherwise(F.lit(2)).cast("long")
    )
    return ranked_products_by(dated, "year", fraction).select("year", *_detail_exprs())


def segment_migration(lines: DataFrame, fraction: float = DEFAULT_FRACTION, split: str = SECOND_YEAR_START) -> DataFrame:
    """Each product's segment in both years and whether it entered or left the top."""
    top, _ = segment_labels(fraction)
    years = pareto_by_year(lines, fraction, split)
    first = years.where(F.col("year") == 1).select("StockCode", F.col("ParetoSegment").alias("first_segment"))
    second = years.where(F.col("year") == 2).select("StockCode", F.col("ParetoSegment").alias("second_segment"))
    both = first.join(second, "StockCode", "full_outer")
    was_top = F.coalesce(F.col("first_segment") == top, F.lit(False))
    is_top = F.coalesce(F.col("second_segment") == top, F.lit(False))
    change = F.when(is_top & ~was_top, "entered").when(was_top & ~is_top, "left").otherwise("unchanged")
    return both.select("StockCode", "first_segment", "second_segment", change.alias("change"))


def country_pareto(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Pareto ranking of products within each country: rank, shares and segment per country.

    Lines are summed per (country, product, invoice) first, so a hot product
    or country folds map-side and the distinct order count needs no
    ``Expand``.  The ranking runs within each country with
    ``rank_within_groups``, so a country holding most products spreads over
    many tasks.  Ranks, shares and the top segment are relative to the
    country's products.
    """
    top, rest = segment_labels(fraction)
    per_order = lines.groupBy("Country", "StockCode", "Invoice").agg(F.sum("LineRevenue").alias("_rev"))
    per_product = per_order.groupBy("Country", "StockCode").agg(
        F.sum("_rev").alias("_rev"), F.count(F.lit(1)).cast("long").alias("NumberOfOrders")
    )
    ranked = rank_within_groups(per_product, "Country", "_rev", "StockCode")
    rev = F.col("_rev")
    total = F.col("GrandRevenue")
    return ranked.select(
        "Country",
        "RevenueRank",
        "StockCode",
        money(rev, 2).alias("TotalRevenue"),
        "NumberOfOrders",
        F.round(percent_of(rev, total), 4).alias("Revenue %"),
        F.round(percent_of(F.col("RunningRevenue"), total), 4).alias("Cumulative Revenue %"),
        F.when(F.col("RevenueRank") <= cut_count(F.col("ProductCount"), fraction), F.lit(top))
        .otherwise(F.lit(rest))
        .alias("ParetoSegment"),
    )


def customer_concentration(lines: DataFrame, fraction: float = DEFAULT_FRACTION, buckets: int | None = None) -> DataFrame:
    """Pareto ranking of customers by spend: rank, shares and segment, sorted by rank.

    The product analysis turned to buyers: which share of customers brings
    which share of revenue.  Lines are summed per (customer, invoice) first,
    so a customer holding a large part of the lines folds map-side and the
    distinct order count needs no ``Expand``; the ranking is the distributed
    ``rank_by_measure`` keyed by customer number, so no step gathers all
    customers in one task.  Lines without a customer number are left out,
    since no customer can be ranked for them.
    """
    per_order = (
        lines.where(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID", "Invoice")
        .agg(F.sum("Quantity").alias("_units"), F.sum("LineRevenue").alias("_rev"))
    )
    customers = per_order.groupBy("CustomerID").agg(
        F.sum("_units").cast("long").alias("TotalUnitsBought"),
        F.sum("_rev").cast("decimal(38,4)").alias("TotalRevenue"),
        F.count("Invoice").cast("long").alias("NumberOfOrders"),
    )
    ranked = _with_shares(rank_by_measure(customers, "TotalRevenue", "CustomerID", buckets), fraction)
    return ranked.select(
        "RevenueRank",
        "CustomerID",
        "TotalUnitsBought",
        money(F.col("TotalRevenue"), 2).alias("TotalRevenue"),
        "NumberOfOrders",
        F.round(F.col("RevenuePct"), 4).alias("Revenue %"),
        F.round(F.col("CumulativeRevenuePct"), 4).alias("Cumulative Revenue %"),
        "ParetoSegment",
    ).orderBy("RevenueRank", "CustomerID")
