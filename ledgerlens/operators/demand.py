"""Units that each product will probably sell in the next four weeks.

Most products sell on few days, with a bulk order now and then.  An average
follows these bulk orders, a median does not, and it has the least absolute error
on such sales.  How many past windows of 28 days the median should span depends on
how steady demand is, so the span is chosen by what would have forecast the three
latest known windows best.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.storage import materialize

DAYS = 28
# Windows that the median may span: a quarter, half a year, a year.
SPANS = (3, 6, 13)
# Latest known windows on which the spans are compared.
TRIALS = 3


def _median(values: Column) -> Column:
    """Median of an array of numbers; 0 for an empty one."""
    in_order, n = F.sort_array(values), F.size(values)
    middle = F.get(in_order, F.floor((n - 1) / 2).cast("int")) + F.get(in_order, F.floor(n / 2).cast("int"))
    return F.when(n > 0, middle / 2.0).otherwise(0.0)


def _forecast(window: int, span: int) -> Column:
    """Median units of the ``span`` windows before ``window``; windows count backwards from 0, the latest."""
    return _median(F.slice("units", window + 2, span))


def _best_span(sales: DataFrame, window: int, windows: int) -> int:
    """The span that would have forecast the windows before ``window`` best, in total over all products."""
    trials = [w for w in range(window + 1, window + 1 + TRIALS) if w + 1 < windows]
    if not trials:
        return SPANS[-1]
    errors = [reduce(add, [F.abs(_forecast(w, s) - F.get("units", F.lit(w))) for w in trials]) for s in SPANS]
    found = sales.agg(*[F.sum(e).alias(f"span{s}") for e, s in zip(errors, SPANS)]).first()
    return min(SPANS, key=lambda s: (found[f"span{s}"] or 0, -s))


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Per product: units of the last 28 days, what would have been forecast for them, and the forecast for the next 28.

    The second figure is made as the third is, from earlier lines only, and
    shows how far to trust it.  Lines without a date don't count.  A window
    without a sale counts as 0, except before the table's first full window.
    """
    dated = lines.where("InvoiceDate is not null")
    day = F.to_date("InvoiceDate")
    first, last = dated.agg(F.min(day), F.max(day)).first()
    windows = ((last - first).days + 1) // DAYS if last else 0
    ago = F.floor(F.datediff(F.lit(last).cast("date"), day) / DAYS).cast("int").alias("ago")
    sold = dated.groupBy("StockCode", ago).agg(F.sum("Quantity").alias("sold"))
    sold = sold.groupBy("StockCode").agg(F.map_from_entries(F.collect_list(F.struct("ago", "sold"))).alias("sold"))
    known = max(1, min(windows, SPANS[-1] + TRIALS + 1))
    units = F.transform(F.sequence(F.lit(0), F.lit(known - 1)), lambda w: F.coalesce(F.element_at("sold", w), F.lit(0)))
    sales = materialize(sold.select("StockCode", units.alias("units")))
    return sales.select(
        "StockCode",
        F.get("units", F.lit(0)).alias("ActualUnits"),
        _forecast(0, _best_span(sales, 0, known)).alias("BacktestUnits"),
        _forecast(-1, _best_span(sales, -1, known)).alias("ForecastUnits"),
    )
