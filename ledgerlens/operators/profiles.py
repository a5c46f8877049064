"""Profiles and order-level views of the stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import money, month_text, timestamp_text

# Labels of the seven profile figures, in display order.
PROFILE_METRICS = ("Transactions", "Customers", "Products", "Countries", "Revenue (GBP)", "Date from", "Date to")


def table_profile(lines: DataFrame) -> DataFrame:
    """One row: lines, distinct customers, products and countries, revenue, date span.

    Distinct counts ignore nulls; revenue is the exact sum rounded to 2
    places; dates are ``yyyy-MM-dd HH:mm:ss`` text.  All seven come from one
    aggregate, so the table is scanned once.
    """
    return lines.agg(
        F.count(F.lit(1)).cast("long").alias("Transactions"),
        F.count_distinct("CustomerID").cast("long").alias("Customers"),
        F.count_distinct("StockCode").cast("long").alias("Products"),
        F.count_distinct("Country").cast("long").alias("Countries"),
        money(F.sum("LineRevenue"), 2).alias("Revenue (GBP)"),
        timestamp_text(F.min("InvoiceDate")).alias("Date from"),
        timestamp_text(F.max("InvoiceDate")).alias("Date to"),
    )


def _display_count(c):
    return F.when(F.abs(c) > 999, F.format_number(c, 0)).otherwise(c.cast("string"))


def profile_formatted(lines: DataFrame) -> DataFrame:
    """The seven profile figures as labelled display text, one row each.

    Counts above 999 get comma separators; revenue above 999 gets separators
    and two decimals, otherwise its shortest decimal form.
    """
    p = table_profile(lines)
    revenue = F.col("`Revenue (GBP)`")
    values = [
        _display_count(F.col("Transactions")),
        _display_count(F.col("Customers")),
        _display_count(F.col("Products")),
        _display_count(F.col("Countries")),
        F.when(F.abs(revenue) > 999, F.format_number(revenue, 2)).otherwise(revenue.cast("string")),
        F.col("`Date from`"),
        F.col("`Date to`"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("position"),
                F.lit(name).alias("Metric"),
                v.alias("Value"),
            )
            for i, (name, v) in enumerate(zip(PROFILE_METRICS, values))
        ]
    )
    return p.select(F.inline(rows))


def profile_by_month(lines: DataFrame) -> DataFrame:
    """Per calendar month (zoneless ``yyyy-MM``): lines, reach and revenue."""
    return lines.groupBy(month_text(F.col("InvoiceDate")).alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("Transactions"),
        F.count_distinct("CustomerID").cast("long").alias("Customers"),
        F.count_distinct("StockCode").cast("long").alias("Products"),
        F.count_distinct("Country").cast("long").alias("Countries"),
        money(F.sum("LineRevenue"), 2).alias("Revenue"),
    )


def invoice_revenue(lines: DataFrame) -> DataFrame:
    """Per invoice: first date, customers, lines, products, units and exact revenue."""
    return lines.groupBy("Invoice").agg(
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.count_distinct("CustomerID").cast("long").alias("Customers"),
        F.count(F.lit(1)).cast("long").alias("Lines"),
        F.count_distinct("StockCode").cast("long").alias("Products"),
        F.sum("Quantity").cast("long").alias("Units"),
        F.sum("LineRevenue").cast("decimal(38,4)").alias("Revenue"),
    )


def top_products_per_country(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each country's k best products by exact revenue, ties at the edge kept.

    The rank filter on a literal k lets Spark cut each country's candidates
    per task before the window exchange.
    """
    per = lines.groupBy("Country", "StockCode").agg(F.sum("LineRevenue").alias("_rev"))
    w = Window.partitionBy("Country").orderBy(F.col("_rev").desc())
    ranked = per.withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "Country", "StockCode", F.col("rank").cast("long").alias("rank"), money(F.col("_rev"), 2).alias("TotalRevenue")
    )


def product_description_variants(lines: DataFrame) -> DataFrame:
    """Codes whose lines carry two or more distinct descriptions, and the one reported."""
    pairs = lines.where(F.col("Description").isNotNull()).select("StockCode", "Description").distinct()
    grouped = pairs.groupBy("StockCode").agg(F.array_sort(F.collect_list("Description")).alias("variants"))
    return grouped.where(F.size("variants") >= 2).select(
        "StockCode",
        F.size("variants").cast("long").alias("n_variants"),
        "variants",
        F.element_at("variants", -1).alias("reported"),
    )
