"""What each slicer of the dashboard still offers under the choices made in the others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_text
from ledgerlens.operators.pareto import DEFAULT_FRACTION, REVENUE, ranked_products, segment_table

SLICERS = ("month", "Country", "StockCode", "ParetoSegment")
Selection = Mapping[str, Sequence[str | None]]


def slicer_counts(lines: DataFrame, selections: Mapping[int, Selection], fraction: float = DEFAULT_FRACTION) -> DataFrame:
    """Lines and revenue of every slicer item, for several numbered ``selections`` at once.

    A selection lists the chosen items of each slicer; one that is not listed
    restricts nothing.  Null is an item like any other.  An item counts the lines
    that meet the choices in all other slicers: those that fail no choice, and
    those that fail only its own slicer's.  So the lines are folded to one row
    per combination of items first, and each row is tested once per selection,
    with one bit for every slicer that it fails.
    """
    segments, _ = segment_table(ranked_products(lines, fraction, figures=REVENUE))
    cells = lines.withColumn("month", month_text(F.col("InvoiceDate"))).groupBy("month", "Country", "StockCode")
    cells = cells.agg(F.count(F.lit(1)).alias("Lines"), F.sum("LineRevenue").alias("Revenue")).join(segments, "StockCode")

    def chosen(selection: Selection, slicer: str):
        return reduce(lambda a, b: a | b, [F.col(slicer).eqNullSafe(F.lit(item)) for item in selection[slicer]], F.lit(False))

    def tested(number: int, selection: Selection):
        fails = [F.when(chosen(selection, s), 0).otherwise(1 << i) for i, s in enumerate(SLICERS) if selection.get(s)]
        return F.struct(F.lit(number).cast("long").alias("selection"), reduce(add, fails, F.lit(0)).alias("fails"))

    cells = cells.select("*", F.inline(F.array(*[tested(n, s) for n, s in selections.items()])))
    items = [F.struct(F.lit(s).alias("slicer"), F.col(s).alias("item"), F.lit(1 << i).alias("bit")) for i, s in enumerate(SLICERS)]
    cells = cells.select("selection", "fails", "Lines", "Revenue", F.inline(F.array(*items)))
    counts = F.col("fails").isin(0) | (F.col("fails") == F.col("bit"))
    totals = cells.groupBy("selection", "slicer", "item").agg(
        F.sum(F.when(counts, F.col("Lines")).otherwise(0)).alias("Lines"),
        F.sum(F.when(counts, F.col("Revenue")).otherwise(0)).cast("decimal(38,4)").alias("Revenue"),
    )
    listed = F.lit(False)
    for number, selection in selections.items():
        for slicer, wanted in selection.items():
            for item in wanted:
                own = (F.col("selection") == number) & (F.col("slicer") == slicer)
                listed = listed | (own & F.col("item").eqNullSafe(F.lit(item)))
    return totals.select("selection", "slicer", "item", listed.alias("chosen"), "Lines", "Revenue")
