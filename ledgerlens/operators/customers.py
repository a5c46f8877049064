"""Customers followed from their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.expressions import month_text


def customer_retention(lines: DataFrame) -> DataFrame:
    """For customers who first bought in a month, how many bought in each later month, and for how much.

    Every month up to the table's last one is listed, also if nobody came back.
    Lines without a date don't count.
    """
    # Months are numbered, so that the distance between two of them is a difference.
    date = F.col("InvoiceDate")
    spent = lines.where("InvoiceDate is not null").groupBy("CustomerID", (F.year(date) * 12 + F.month(date) - 1).alias("month"))
    spent = spent.agg(F.sum("LineRevenue").alias("Revenue"))
    per_customer = spent.groupBy("CustomerID").agg(
        F.min("month").alias("cohort"), F.collect_list(F.struct("month", "Revenue")).alias("months")
    )
    active = per_customer.select("cohort", F.inline("months")).groupBy("cohort", "month")
    active = active.agg(F.count(F.lit(1)).alias("Customers"), F.sum("Revenue").alias("Revenue"))
    # From here on there is at most one row per pair of months.
    cohorts = active.where("month = cohort").select("cohort", F.col("Customers").alias("CohortSize"))
    last = active.agg(F.max("month").alias("last"))
    every = cohorts.join(F.broadcast(last)).select("cohort", "CohortSize", F.explode(F.sequence("cohort", "last")).alias("month"))
    customers = F.coalesce("Customers", F.lit(0))
    first_day = F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
    return every.join(active, ["cohort", "month"], "left").select(
        month_text(first_day).alias("cohort"),
        (F.col("month") - F.col("cohort")).cast("long").alias("months_since"),
        "CohortSize",
        customers.alias("Customers"),
        (customers * 100.0 / F.col("CohortSize")).alias("retention"),
        F.coalesce("Revenue", F.lit(0)).cast("decimal(38,4)").alias("Revenue"),
    )
