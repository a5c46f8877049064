"""Every measure of the dashboard's pivot tables, with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_text
from ledgerlens.operators.pareto import DEFAULT_FRACTION, REVENUE, ranked_products, segment_table

DIMENSIONS = {"by_month": "month", "by_country": "Country", "by_segment": "ParetoSegment"}
# Measures that count different values, and the columns that hold these.
DISTINCT = {"Orders": "Invoice", "Customers": "CustomerID", "Products": "StockCode"}


def dashboard_cube(lines: DataFrame, fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Lines, units, revenue, orders, customers and products for each subset of month, country and segment.

    ``by_month``, ``by_country`` and ``by_segment`` tell which dimensions a row
    is split by.  The columns of the others are null, as are those of lines
    without a month or country.

    An order or customer can be in many cells, so these counts don't add up.
    The lines are therefore folded once to one row for each cell and invoice,
    customer or product in it, and only these rows are repeated for the subsets,
    where they fold again before they are counted.
    """
    segments, _ = segment_table(ranked_products(lines, fraction, figures=REVENUE))
    placed = lines.join(segments, "StockCode").withColumn("month", month_text(F.col("InvoiceDate")))
    # The sums travel with the invoices, so each line adds to them once.
    values = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(c).cast("string").alias("value"), F.lit(m == "Orders").alias("sums")) for m, c in DISTINCT.items()]
    )
    cells = placed.select(*DIMENSIONS.values(), "Quantity", "LineRevenue", F.inline(values))

    def total(value: Column, name: str) -> Column:
        return F.sum(F.when(F.col("sums"), value)).alias(name)

    keys = [*DIMENSIONS.values(), "measure", "value"]
    cells = cells.groupBy(*keys).agg(
        total(F.lit(1), "Lines"), total(F.col("Quantity"), "Units"), total(F.col("LineRevenue"), "Revenue")
    )
    subsets = F.array(*[F.struct(*[F.lit(bool(n >> i & 1)).alias(flag) for i, flag in enumerate(DIMENSIONS)]) for n in range(8)])
    cells = cells.select("*", F.inline(subsets))
    cells = cells.withColumns({c: F.when(F.col(flag), F.col(c)) for flag, c in DIMENSIONS.items()})
    sums = ("Lines", "Units", "Revenue")
    # Moved before they fold again, or a task would hold its rows for all subsets in memory.
    cells = cells.repartition(*DIMENSIONS, *keys).groupBy(*DIMENSIONS, *keys).agg(*[F.sum(c).alias(c) for c in sums])
    known = F.col("value").isNotNull()
    totals = cells.groupBy(*DIMENSIONS, *DIMENSIONS.values()).agg(
        *[F.sum(c).alias(c) for c in sums], *[F.count_if(known & (F.col("measure") == m)).alias(m) for m in DISTINCT]
    )
    return totals.select(
        *DIMENSIONS, *DIMENSIONS.values(), "Lines", "Units", F.col("Revenue").cast("decimal(38,4)").alias("Revenue"), *DISTINCT
    )
