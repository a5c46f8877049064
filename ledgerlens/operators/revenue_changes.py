"""Why each product's revenue changed between the two trading years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.pareto import SECOND_YEAR_START

MONEY = "decimal(38,4)"


def _share_in_cents(amount: Column, part: Column, whole: Column) -> Column:
    """``amount`` x ``part`` / ``whole``, rounded once to 2 places, halves away from zero; ``whole`` is above 0.

    Decimal division rounds to a number of places that depends on its types, so
    the quotient is taken of whole numbers that it divides exactly.
    """
    number = (F.abs(amount) * 10_000).cast("decimal(38,0)") * F.abs(part) * 2
    step = (whole * 200).cast("decimal(20,0)")
    number = (number + whole * 100).cast("decimal(38,0)")
    cents = ((number - number % step) / step).cast("decimal(34,0)")
    return F.signum(part).cast("int") * F.signum(amount).cast("int") * cents / 100


def revenue_change_drivers(lines: DataFrame, second_year: str = SECOND_YEAR_START) -> DataFrame:
    """Split each product's revenue change into volume, price and range effects, which add up to it exactly.

    Volume is what the change in units would have brought at the first year's
    average price; the rest of the change is due to the price.  The change of a
    product that sold no units in one of the years is an effect of the range.
    Lines without a date don't count.
    """
    late = F.col("InvoiceDate") >= F.lit(second_year).cast("timestamp_ntz")

    def total(column: str, when: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0)).cast(kind)

    years = lines.where("InvoiceDate is not null").groupBy("StockCode").agg(
        total("LineRevenue", ~late, MONEY).alias("FirstRevenue"),
        total("LineRevenue", late, MONEY).alias("SecondRevenue"),
        total("Quantity", ~late, "long").alias("first_units"),
        total("Quantity", late, "long").alias("second_units"),
    )
    both = (F.col("first_units") > 0) & (F.col("second_units") > 0)
    change = F.col("SecondRevenue") - F.col("FirstRevenue")
    volume = _share_in_cents(F.col("FirstRevenue"), F.col("second_units") - F.col("first_units"), F.col("first_units"))
    years = years.withColumn("volume_effect", F.when(both, volume).otherwise(0).cast(MONEY))
    return years.select(
        "StockCode",
        "FirstRevenue",
        "SecondRevenue",
        "volume_effect",
        F.when(both, change - F.col("volume_effect")).otherwise(0).cast(MONEY).alias("price_effect"),
        F.when(both, 0).otherwise(change).cast(MONEY).alias("range_effect"),
    )
