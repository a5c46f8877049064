"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the input tables as Parquet (``invoice_lines``,
``ledger_lines``, ``source_files``).  Jobs that write (ingest, layout,
publishing, quarantine) write under a fresh folder of the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    approximate,
    articles,
    baskets,
    cancellations,
    cleaning,
    cube,
    customers,
    demand,
    month_summaries,
    pareto,
    profiles,
    ranking,
    revenue_changes,
    slicers,
)
from ledgerlens.plans import ingest, publish, storage
from ledgerlens.plans.tables import raw_lines, sales_lines, source_files

# The default range of the date lookup: one month, zoneless.
DEFAULT_RANGE = ("2010-03-01 00:00:00", "2010-04-01 00:00:00")

# Choices that the dashboard opens with: none, two neighbouring markets, and last autumn's best sellers at home.
DEFAULT_SELECTIONS = {
    1: {},
    2: {"Country": ["Germany", "France"]},
    3: {"Country": ["United Kingdom"], "month": ["2010-11", "2011-11"], "ParetoSegment": ["Top 10%"]},
}

# Default query for sql_over_transactions: chained CTEs from lines to
# invoices to customers, reporting order value per country.
DEFAULT_SQL = """
WITH invoices AS (
    SELECT Invoice, CustomerID, Country, SUM(LineRevenue) AS revenue, COUNT(*) AS lines
    FROM transactions
    GROUP BY Invoice, CustomerID, Country
),
customers AS (
    SELECT CustomerID, Country, COUNT(*) AS orders, SUM(revenue) AS revenue, SUM(lines) AS lines
    FROM invoices
    GROUP BY CustomerID, Country
)
SELECT Country,
       COUNT(*) AS customers,
       SUM(orders) AS orders,
       SUM(lines) AS lines,
       CAST(ROUND(SUM(revenue), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(revenue) / SUM(orders), 2) AS DOUBLE) AS revenue_per_order
FROM customers
GROUP BY Country
"""


# ---- cleaning of the raw delivery ---------------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(raw_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(raw_lines(spark, data_dir))


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.row_reconciliation(raw_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: write the rejected raw lines with their reason beside the sales table, return them as stored."""
    path = f"{storage.workspace(spark, 'sales-table')}.rejected"
    rejected = cleaning.rejected_lines(raw_lines(spark, data_dir))
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.duplicate_line_groups(raw_lines(spark, data_dir))


# ---- product ranking and Pareto reports ----------------------------------------------------


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.product_revenue(sales_lines(spark, data_dir))


def pareto_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_ranking(sales_lines(spark, data_dir))


def pareto_top_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_top_detail(sales_lines(spark, data_dir))


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_summary(sales_lines(spark, data_dir))


def pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_curve(sales_lines(spark, data_dir))


def revenue_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.revenue_pivot(sales_lines(spark, data_dir))


def bulk_order_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ranking, with a flag on top-segment products sold in a single order."""
    flagged = pareto.flag_bulk_orders(pareto.ranked_products(sales_lines(spark, data_dir)))
    return pareto.detail_columns(flagged, "IsBulkOutlier")


def pareto_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.pareto_by_year(sales_lines(spark, data_dir))


def country_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.country_pareto(sales_lines(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.customer_concentration(sales_lines(spark, data_dir))


def concentration_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.concentration_curve_points(sales_lines(spark, data_dir))


def segment_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.segment_customer_reach(sales_lines(spark, data_dir))


def customer_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.customer_segment_mix(sales_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.segment_migration(sales_lines(spark, data_dir))


def revenue_share_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.revenue_share_cutoff(sales_lines(spark, data_dir))


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.abc_classification(sales_lines(spark, data_dir))


def revenue_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.revenue_concentration_index(sales_lines(spark, data_dir))


def single_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return pareto.single_order_products(sales_lines(spark, data_dir))


# ---- profiles and order views ---------------------------------------------------------------


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.table_profile(sales_lines(spark, data_dir))


def profile_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_formatted(sales_lines(spark, data_dir))


def profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_by_month(sales_lines(spark, data_dir))


def invoice_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.invoice_revenue(sales_lines(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.top_products_per_country(sales_lines(spark, data_dir))


def product_description_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.product_description_variants(sales_lines(spark, data_dir))


# ---- promotions, procurement and the dashboard ----------------------------------------------


def cancelled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancellation with the sale that it reverses, to see which ranked revenue was never earned."""
    return cancellations.cancelled_sales(raw_lines(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on at least 1% of all orders, for promotions that offer one with the other."""
    return baskets.bought_together(sales_lines(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All measures by month, country and Pareto segment, subtotals included, for pivot tables."""
    return cube.dashboard_cube(sales_lines(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product will probably sell in the next four weeks, to plan what to buy."""
    return demand.demand_forecast(sales_lines(spark, data_dir))


def slicer_counts(spark: SparkSession, data_dir: str, selections=DEFAULT_SELECTIONS) -> DataFrame:
    """What each item of the dashboard's slicers holds under the choices made in the other slicers."""
    return slicers.slicer_counts(sales_lines(spark, data_dir), selections)


def month_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's profile for every range of months, from stored monthly summaries."""
    path = storage.workspace(spark, "month-summaries")
    month_summaries.write_month_summaries(sales_lines(spark, data_dir), path)
    return month_summaries.month_range_profile(spark, path)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back in each month after their first purchase, and what they spend."""
    return customers.customer_retention(sales_lines(spark, data_dir))


def split_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles sold under several codes, ranked as one, since a split hides a revenue driver."""
    return articles.split_products(sales_lines(spark, data_dir))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's revenue change between the trading years, split into volume, price and range."""
    return revenue_changes.revenue_change_drivers(sales_lines(spark, data_dir))


# ---- approximate reports for very large tables ---------------------------------------------


def approx_pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_pareto_cutoff(sales_lines(spark, data_dir))


def approx_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_product_orders(sales_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(sales_lines(spark, data_dir))



def sliced_country_pareto(
    spark: SparkSession, data_dir: str, countries: tuple[str, ...] = ("United Kingdom", "France")
) -> DataFrame:
    """The country rankings of the chosen countries, as a dashboard slicer shows them."""
    return pareto.slice_by(country_pareto(spark, data_dir), {"Country": countries})


# ---- stored table: layout, lookups, SQL ------------------------------------------------------


def store_lookup_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.workspace(spark, "sales-table")
    return storage.store_lookup_layout(sales_lines(spark, data_dir), path)


def _first(rows: DataFrame):
    """The first value of the first row; null, which matches no line, for an empty table."""
    row = rows.first()
    return row[0] if row else None


def invoice_lookup(spark: SparkSession, data_dir: str, invoice: str | None = None) -> DataFrame:
    """Lines of one invoice; by default the invoice of the table's greatest line revenue."""
    lines = sales_lines(spark, data_dir)
    if invoice is None:
        invoice = _first(lines.orderBy(F.desc("LineRevenue"), "Invoice").select("Invoice"))
    return storage.invoice_lookup(spark, lines, invoice)


def customer_lookup(spark: SparkSession, data_dir: str, customer: int | None = None) -> DataFrame:
    """Lines of one customer; by default the customer with the most lines."""
    lines = sales_lines(spark, data_dir)
    if customer is None:
        customer = _first(lines.groupBy("CustomerID").count().orderBy(F.desc("count"), "CustomerID"))
    return storage.customer_lookup(spark, lines, customer)


def product_lookup(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """Lines of one product; by default the most frequent code, the hottest key."""
    lines = sales_lines(spark, data_dir)
    if code is None:
        code = _first(lines.groupBy("StockCode").count().orderBy(F.desc("count"), "StockCode"))
    return storage.product_lookup(spark, lines, code)


def date_range_lines(spark: SparkSession, data_dir: str, start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    return storage.date_range_lines(spark, sales_lines(spark, data_dir), start, end)


def sql_over_transactions(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL) -> DataFrame:
    return storage.sql_over_table(spark, sales_lines(spark, data_dir), sql)


# ---- ingest of delivered files ------------------------------------------------------------------


def _reported(report: ingest.LoadReport, path: str) -> DataFrame:
    """The stored table, once the load's report lies beside it."""
    ingest.write_report(report, f"{path}.load")
    return report.table


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.workspace(spark, "sales-table")
    return _reported(ingest.ingest_csv_files(source_files(spark, data_dir), path), path)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.workspace(spark, "sales-table")
    return _reported(ingest.ingest_workbooks(source_files(spark, data_dir), path), path)


def ingest_preferred_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    path = storage.workspace(spark, "sales-table")
    _, per_file = ingest.ingest_preferred_sources(source_files(spark, data_dir), path)
    return per_file


def validate_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_source_schema(source_files(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.file_reconciliation(source_files(spark, data_dir))


def workbook_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.workbook_reconciliation(source_files(spark, data_dir))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = storage.workspace(spark, "report")
    return publish.publish_report(spark, sales_lines(spark, data_dir), out)
