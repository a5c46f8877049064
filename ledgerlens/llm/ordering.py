"""Places of rows in a total order, without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored

# A row's number within its partition takes the low bits of monotonically_increasing_id().
PARTITION_BITS = 33


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``position`` from 0 in ascending ``order``, nulls first.

    Rows are sorted in ranges; only the number of rows of each range, one row
    per partition, is summed in a single task.  Rows that tie get consecutive
    positions.  The sorted rows are kept in ``folder``.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    marked = stored(in_order.withColumn("position", F.monotonically_increasing_id()), folder)
    part = F.shiftright("position", PARTITION_BITS)
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = (
        marked.groupBy(part.alias("part"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("part", (F.coalesce(earlier, F.lit(0)) - F.shiftleft("part", PARTITION_BITS)).alias("shift"))
    )
    placed = marked.join(F.broadcast(starts), part == F.col("part"))
    return placed.withColumn("position", F.col("position") + F.col("shift")).drop("part", "shift")
