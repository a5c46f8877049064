"""Cancellations matched to the sales that they reverse.

A cancellation reverses the latest earlier sale of the same customer, product,
price and number of units that no earlier cancellation took.  That is how
brackets match: sales open, cancellations close, and the number of open sales
tells which of them belong together.  A sale that opens level 3 is closed by the
next cancellation that finds 3 sales open, so within a level, sales and
cancellations take turns.

Levels come from running sums and minima.  These are kept per day and carried
over between days as one row each, so customers and products with very many
sales are still dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import CANCELLATION_PREFIX, PRODUCT_CODE_PATTERN, as_number, line_revenue, read_timestamp
from ledgerlens.operators.cleaning import TYPED_COLUMNS, kept_lines, typed_columns, validate_columns
from ledgerlens.plans.storage import materialize

# What a sale and its cancellation have in common.
SHARED = ("CustomerID", "StockCode", "Price", "Units")
# Combinations of these that are sent to every executor; more are joined by shuffle.
BROADCAST_KEYS = 500_000


def cancellation_lines(raw: DataFrame) -> DataFrame:
    """Distinct typed cancellation lines: the other cleaning rules hold, and the quantity is negative."""
    validate_columns(raw)
    code, invoice = F.col("StockCode").cast("string"), F.col("Invoice").cast("string")
    kept = raw.where(
        invoice.startswith(CANCELLATION_PREFIX)
        & code.rlike(PRODUCT_CODE_PATTERN)
        & (as_number(F.col("Quantity").cast("string")) < 0)
        & (as_number(F.col("Price").cast("string")) > 0)
        & F.col("Customer_ID").isNotNull()
    )
    return kept.select(*typed_columns(kept)).dropDuplicates(list(TYPED_COLUMNS))


def match_last_open(events: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """For every closing event of a group, the latest opening one before it that is still open.

    ``events`` has ``closes`` (boolean), ``at`` (timestamp) and ``label`` besides
    the columns of ``group``, none of them null.  Openings come before closings
    of the same time, and labels order what is left.  Returns the closing events
    with ``opened_at`` and ``opened_label``, null where nothing was open.
    """
    events = events.withColumn("day", F.to_date("at"))
    in_order = Window.partitionBy(*group, "day").orderBy("at", "closes", "label")
    step = F.when(F.col("closes"), -1).otherwise(1)
    # Numbers fix the order of equal events for the windows that follow.
    events = events.withColumn("number", F.row_number().over(in_order))
    events = events.withColumn("sum", F.sum(step).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    events = events.withColumn("least", F.min("sum").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    events = events.withColumn("least_before", F.min("sum").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))

    # Open sales at the start of each day: the sum of all steps so far, without the closings that found none open.
    days = events.groupBy(*group, "day").agg(F.sum(step).alias("change"), F.min("sum").alias("low"))
    before = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("start", F.coalesce(F.sum("change").over(before), F.lit(0)))
    lowest = F.coalesce(F.min(F.col("start") + F.col("low")).over(before), F.lit(0))
    days = days.select(*group, "day", (F.col("start") - F.least(F.lit(0), lowest)).alias("open"))

    events = events.join(days, [*group, "day"])
    now = F.col("open") + F.col("sum") - F.least(F.lit(0), F.col("open") + F.col("least"))
    # A closing event belongs to the level that it found open; one that takes the sum to a new low found none.
    missed = F.col("closes") & (F.col("open") + F.col("sum") < F.least(F.lit(0), F.col("open") + F.col("least_before")))
    events = events.withColumn("level", F.when(missed, 0).otherwise(now + F.col("closes").cast("int")))

    # Within a level and day, the event before a closing one opened it, unless that was on an earlier day.
    event = F.struct(F.col("closes").alias("closes"), F.col("at").alias("at"), F.col("label").alias("label"))
    level = Window.partitionBy(*group, "level", "day").orderBy("number")
    events = events.withColumn("opener", F.lag(event).over(level)).withColumn("last", F.lead("closes").over(level).isNull())
    found = events.where(F.col("closes") & ((F.col("level") == 0) | F.col("opener").isNotNull()))
    found = found.withColumn("opener", F.when(F.col("level") > 0, F.col("opener")))
    carried = events.where((F.col("level") > 0) & F.when(F.col("closes"), F.col("opener").isNull()).otherwise(F.col("last")))
    carried = carried.withColumn("opener", F.lag(event).over(Window.partitionBy(*group, "level").orderBy("day", "number"))).where("closes")
    return found.unionByName(carried).select(
        *group, "at", "label", F.col("opener.at").alias("opened_at"), F.col("opener.label").alias("opened_label")
    )


def cancelled_sales(raw: DataFrame) -> DataFrame:
    """One row per cancellation, with the sale that it reverses, if there is one.

    Such sales still count as revenue in the ranking, though it was never earned.
    Lines without a date, or with one that does not parse, match nothing.
    """
    validate_columns(raw)
    # Dates are read here without failing: filters on them may run before the rules that reject a line.
    raw = raw.withColumn("InvoiceDate", read_timestamp(F.col("InvoiceDate").cast("string")))
    cancelled = cancellation_lines(raw).withColumn("Units", -F.col("Quantity"))
    cancelled = materialize(cancelled.select(*SHARED, F.col("InvoiceDate").alias("at"), F.col("Invoice").alias("label")))
    able = F.col("at").isNotNull() & F.col("CustomerID").isNotNull()
    # Few lines are cancelled, so only sales that share their values are worth a shuffle.
    wanted = materialize(cancelled.select(*SHARED).distinct())
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    sales = kept_lines(raw).withColumn("Units", F.col("Quantity")).join(wanted, list(SHARED), "left_semi")
    sales = sales.dropDuplicates(list(TYPED_COLUMNS))
    sales = sales.select(*SHARED, F.col("InvoiceDate").alias("at"), F.col("Invoice").alias("label")).where(able)
    events = sales.withColumn("closes", F.lit(False)).unionByName(cancelled.where(able).withColumn("closes", F.lit(True)))
    matched = match_last_open(materialize(events), SHARED)
    rest = cancelled.where(~able).withColumns(
        {"opened_at": F.lit(None).cast("timestamp_ntz"), "opened_label": F.lit(None).cast("string")}
    )
    return matched.unionByName(rest).select(
        F.col("label").alias("CancelInvoice"),
        F.col("at").alias("CancelDate"),
        "CustomerID",
        "StockCode",
        "Price",
        "Units",
        line_revenue(F.col("Units"), F.col("Price")).alias("CancelledRevenue"),
        F.col("opened_label").alias("SaleInvoice"),
        F.col("opened_at").alias("SaleDate"),
    )
