"""Product aggregation and a distributed global ranking by revenue.

A global ``rank() OVER (ORDER BY revenue DESC)`` or running sum makes Spark
move every row into one partition.  ``rank_by_measure`` computes the same
values with partitioned windows instead:

1. count the rows; when they fit one bucket, the windows run in one task;
2. otherwise range-partition the rows on (measure desc, key asc) and record
   each row's partition as its bucket, checkpointed so the assignment is
   fixed; a group of equal measures spans as many buckets as its size needs;
3. collect one short row per bucket (count, sum, highest and lowest measure),
   at most ``MAX_BUCKETS`` rows, and derive on the driver each bucket's
   earlier count and sum and how many rows of earlier buckets tie with its
   highest measure; that table is broadcast back;
4. rank, position and running sums are the earlier buckets' figures plus the
   window results inside the bucket, corrected for ties across a boundary.

Bucket bounds only balance the work; results are exact whatever they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlens.plans.storage import materialize

# Upper bound on the number of buckets; the broadcast bucket table never exceeds it.
MAX_BUCKETS = 4096
# Rows per bucket the ranking aims for.
TARGET_BUCKET_ROWS = 200_000


# What is known of a product besides its code, in output order.
PRODUCT_FIGURES = ("ProductDescription", "TotalUnitsSold", "TotalRevenue", "NumberOfOrders")


def product_revenue(lines: DataFrame, by: tuple[str, ...] = (), figures: tuple[str, ...] = PRODUCT_FIGURES) -> DataFrame:
    """Per product: greatest description, units, exact revenue and distinct orders.

    Numbers come from a hash aggregate over (StockCode, Invoice), which also
    yields the exact distinct order count without an ``Expand``; the hot
    product's rows fold map-side.  The description, a string ``max`` that
    Spark can only sort-aggregate, is taken over the distinct
    (StockCode, Description) pairs, a far smaller set than the lines.
    ``by`` names extra grouping columns placed before ``StockCode``, such as
    a year, for one row per (group, product).  ``figures`` names the columns
    that a report uses: without the orders, lines fold to one row per product
    and task, and without the description they are read once.
    """
    keys = [*by, "StockCode"]
    columns = [*keys, *[c for c in PRODUCT_FIGURES if c in figures]]
    if "NumberOfOrders" not in figures:
        numbers = lines.groupBy(*keys).agg(
            F.sum("Quantity").cast("long").alias("TotalUnitsSold"),
            F.sum("LineRevenue").cast("decimal(38,4)").alias("TotalRevenue"),
        )
        return _described(numbers, lines, keys, figures).select(*columns)
    per_order = lines.groupBy(*keys, "Invoice").agg(
        F.sum("Quantity").alias("_units"), F.sum("LineRevenue").alias("_rev")
    )
    numbers = per_order.groupBy(*keys).agg(
        F.sum("_units").cast("long").alias("TotalUnitsSold"),
        F.sum("_rev").cast("decimal(38,4)").alias("TotalRevenue"),
        F.count(F.lit(1)).cast("long").alias("NumberOfOrders"),
    )
    return _described(numbers, lines, keys, figures).select(*columns)


def _described(numbers: DataFrame, lines: DataFrame, keys: list[str], figures: tuple[str, ...]) -> DataFrame:
    """``numbers`` with each product's description, when it is wanted."""
    if "ProductDescription" not in figures:
        return numbers
    descriptions = (
        lines.where(F.col("Description").isNotNull())
        .select(*keys, "Description")
        .distinct()
        .groupBy(*keys)
        .agg(F.max("Description").alias("ProductDescription"))
    )
    return numbers.join(descriptions, keys, "left")


def _range_buckets(df: DataFrame, measure: str, key: str, buckets: int, sum_type) -> DataFrame:
    """Rows with ``_bucket`` and their bucket's earlier count, sum and boundary ties."""
    m = F.col(measure)
    spark = df.sparkSession
    parted = materialize(
        df.repartitionByRange(buckets, m.desc(), F.col(key).asc()).withColumn("_bucket", F.spark_partition_id())
    )
    stats = sorted(
        parted.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum(m).alias("total"), F.max(m).alias("top"), F.min(m).alias("low"))
        .collect(),
        key=lambda r: r["_bucket"],
    )
    crossing = [a["_bucket"] for a, b in zip(stats, stats[1:]) if a["low"] == b["top"]]
    at_low = {}
    if crossing:
        lows = spark.createDataFrame(
            [(r["_bucket"], r["low"]) for r in stats if r["_bucket"] in set(crossing)],
            StructType([StructField("_bucket", IntegerType()), StructField("_low", df.schema[measure].dataType)]),
        )
        at_low = {
            r["_bucket"]: r["cnt"]
            for r in parted.join(F.broadcast(lows), "_bucket")
            .where(m == F.col("_low"))
            .groupBy("_bucket")
            .agg(F.count(F.lit(1)).alias("cnt"))
            .collect()
        }
    rows = []
    prior_cnt, prior_sum = 0, None
    for i, r in enumerate(stats):
        ties = 0
        for earlier in reversed(stats[:i]):
            if earlier["low"] != r["top"]:
                break
            ties += at_low.get(earlier["_bucket"], 0)
            if earlier["top"] != earlier["low"]:
                break
        rows.append((r["_bucket"], prior_cnt, prior_sum, ties, r["top"]))
        prior_cnt += r["cnt"]
        prior_sum = r["total"] if prior_sum is None else prior_sum + r["total"]
    schema = StructType(
        [
            StructField("_bucket", IntegerType()),
            StructField("_prior_cnt", LongType()),
            StructField("_prior_sum", sum_type),
            StructField("_ties", LongType()),
            StructField("_top", df.schema[measure].dataType),
        ]
    )
    table = spark.createDataFrame(rows, schema).withColumn(
        "_prior_sum", F.coalesce(F.col("_prior_sum"), F.lit(0).cast(sum_type))
    )
    return parted.join(F.broadcast(table), "_bucket")


def rank_by_measure(
    df: DataFrame,
    measure: str = "TotalRevenue",
    key: str = "StockCode",
    buckets: int | None = None,
) -> DataFrame:
    """Add exact global ranking columns, highest ``measure`` first.

    Added columns:

    - ``RevenueRank``: 1 + rows with a strictly greater measure (ties share it);
    - ``Position``: 1-based place in (measure desc, key asc) order;
    - ``RunningRevenue``: sum of the measure up to this row in that order;
    - ``GreaterRevenue``: sum of the measure over rows strictly greater;
    - ``ProductCount`` and ``GrandRevenue``: totals over all rows.

    ``buckets`` fixes the number of window partitions; by default it follows
    the row count.  The frame is checkpointed first when a checkpoint
    directory is set, so the counting pass and the ranking read it once.
    """
    df = materialize(df)
    m = F.col(measure)
    sum_type = df.select(F.sum(m)).schema[0].dataType
    totals = df.agg(F.count(F.lit(1)).alias("n"), F.sum(m).alias("s")).first()
    if buckets is None:
        buckets = -(-int(totals["n"]) // TARGET_BUCKET_ROWS)
    buckets = max(1, min(int(buckets), MAX_BUCKETS))
    if buckets == 1:
        based = df.withColumns(
            {
                "_bucket": F.lit(0),
                "_prior_cnt": F.lit(0).cast("long"),
                "_prior_sum": F.lit(0).cast(sum_type),
                "_ties": F.lit(0).cast("long"),
                "_top": F.lit(None).cast(df.schema[measure].dataType),
            }
        )
    else:
        based = _range_buckets(df, measure, key, buckets, sum_type)

    by_value = Window.partitionBy("_bucket").orderBy(m.desc())
    peers_and_above = by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("_bucket").orderBy(m.desc(), F.col(key).asc())
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    local_rank = F.rank().over(by_value)
    ge_count = F.count(F.lit(1)).over(peers_and_above)
    ge_sum = F.sum(m).over(peers_and_above)
    # Rows of earlier buckets equal to this row: only its bucket's highest measure can have them.
    earlier_ties = F.when(m == F.col("_top"), F.col("_ties")).otherwise(F.lit(0).cast("long"))
    return based.select(
        *df.columns,
        (F.col("_prior_cnt") - earlier_ties + local_rank).cast("long").alias("RevenueRank"),
        (F.col("_prior_cnt") + F.row_number().over(in_order)).cast("long").alias("Position"),
        (F.col("_prior_sum") + F.sum(m).over(running)).cast(sum_type).alias("RunningRevenue"),
        (F.col("_prior_sum") - earlier_ties * m + ge_sum - (ge_count - local_rank + 1) * m)
        .cast(sum_type)
        .alias("GreaterRevenue"),
        F.lit(int(totals["n"])).cast("long").alias("ProductCount"),
        F.lit(totals["s"]).cast(sum_type).alias("GrandRevenue"),
    )


def _group_windows(df: DataFrame, group: str, measure: str, key: str, sum_type) -> DataFrame:
    """Ranking columns within each group from windows partitioned by the group alone."""
    m = F.col(measure)
    by_value = Window.partitionBy(group).orderBy(m.desc())
    in_order = Window.partitionBy(group).orderBy(m.desc(), F.col(key).asc())
    everything = Window.partitionBy(group)
    peers = Window.partitionBy(group, measure)
    return df.select(
        *df.columns,
        F.rank().over(by_value).cast("long").alias("RevenueRank"),
        F.row_number().over(in_order).cast("long").alias("Position"),
        F.sum(m).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast(sum_type).alias("RunningRevenue"),
        (F.sum(m).over(by_value.rangeBetween(Window.unboundedPreceding, 0)) - F.count(F.lit(1)).over(peers) * m)
        .cast(sum_type)
        .alias("GreaterRevenue"),
        F.count(F.lit(1)).over(everything).cast("long").alias("ProductCount"),
        F.sum(m).over(everything).cast(sum_type).alias("GrandRevenue"),
    )


def rank_within_groups(
    df: DataFrame,
    group: str,
    measure: str = "TotalRevenue",
    key: str = "StockCode",
    buckets: int | None = None,
) -> DataFrame:
    """The columns of ``rank_by_measure``, computed within each value of ``group`` (nulls form one group).

    Rows are range-partitioned on (group, measure desc, key asc), so a group
    holding most rows spreads over many buckets like any other range.  A
    group inside one bucket needs only that bucket's windows.  Of the groups
    that span several, fewer than there are buckets, one row per (bucket,
    group) pair carries count, sum and extreme measures to the driver, which
    derives what earlier buckets of the same group contribute; that table, of
    at most two rows per bucket, is broadcast back.
    """
    df = materialize(df)
    m = F.col(measure)
    spark = df.sparkSession
    sum_type = df.select(F.sum(m)).schema[0].dataType
    measure_type = df.schema[measure].dataType
    group_type = df.schema[group].dataType
    if buckets is None:
        buckets = -(-df.count() // TARGET_BUCKET_ROWS)
    buckets = max(1, min(int(buckets), MAX_BUCKETS))
    if buckets == 1:
        return _group_windows(df, group, measure, key, sum_type)
    parted = materialize(
        df.repartitionByRange(buckets, F.col(group).asc_nulls_first(), m.desc(), F.col(key).asc()).withColumn(
            "_bucket", F.spark_partition_id()
        )
    )
    summary = parted.groupBy("_bucket", group).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(m).alias("total"), F.max(m).alias("top"), F.min(m).alias("low")
    )
    spans = F.count(F.lit(1)).over(Window.partitionBy(group))
    sequences: dict = {}
    for r in summary.withColumn("_spans", spans).where("_spans > 1").collect():
        sequences.setdefault(r[group], []).append(r)
    crossing = []
    for entries in sequences.values():
        entries.sort(key=lambda r: r["_bucket"])
        crossing += [(a["_bucket"], a[group], a["low"]) for a, b in zip(entries, entries[1:]) if a["low"] == b["top"]]
    at_low = {}
    if crossing:
        lows = spark.createDataFrame(
            crossing,
            StructType(
                [StructField("_b", IntegerType()), StructField("_g", group_type), StructField("_low", measure_type)]
            ),
        )
        hits = parted.join(
            F.broadcast(lows), (F.col("_bucket") == F.col("_b")) & F.col(group).eqNullSafe(F.col("_g"))
        ).where(m == F.col("_low"))
        at_low = {(r["_b"], r["_g"]): r["n"] for r in hits.groupBy("_b", "_g").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for g, entries in sequences.items():
        n = sum(r["cnt"] for r in entries)
        total = None
        for r in entries:
            total = r["total"] if total is None else total + r["total"]
        prior_cnt, prior_sum = 0, None
        for i, r in enumerate(entries):
            ties = 0
            for earlier in reversed(entries[:i]):
                if earlier["low"] != r["top"]:
                    break
                ties += at_low.get((earlier["_bucket"], g), 0)
                if earlier["top"] != earlier["low"]:
                    break
            rows.append((r["_bucket"], g, prior_cnt, prior_sum, ties, r["top"], n, total))
            prior_cnt += r["cnt"]
            prior_sum = r["total"] if prior_sum is None else prior_sum + r["total"]
    schema = StructType(
        [
            StructField("_b", IntegerType()),
            StructField("_g", group_type),
            StructField("_prior_cnt", LongType()),
            StructField("_prior_sum", sum_type),
            StructField("_ties", LongType()),
            StructField("_top", measure_type),
            StructField("_n", LongType()),
            StructField("_total", sum_type),
        ]
    )
    table = F.broadcast(spark.createDataFrame(rows, schema))
    within = Window.partitionBy("_bucket", group)
    based = parted.join(
        table, (F.col("_bucket") == F.col("_b")) & F.col(group).eqNullSafe(F.col("_g")), "left"
    ).withColumns(
        {
            "_prior_cnt": F.coalesce("_prior_cnt", F.lit(0)),
            "_prior_sum": F.coalesce("_prior_sum", F.lit(0).cast(sum_type)),
            "_n": F.coalesce("_n", F.count(F.lit(1)).over(within)),
            "_total": F.coalesce("_total", F.sum(m).over(within)),
        }
    )
    by_value = Window.partitionBy("_bucket", group).orderBy(m.desc())
    peers_and_above = by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("_bucket", group).orderBy(m.desc(), F.col(key).asc())
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_rank = F.rank().over(by_value)
    ge_count = F.count(F.lit(1)).over(peers_and_above)
    ge_sum = F.sum(m).over(peers_and_above)
    earlier_ties = F.when(m == F.col("_top"), F.col("_ties")).otherwise(F.lit(0).cast("long"))
    return based.select(
        *df.columns,
        (F.col("_prior_cnt") - earlier_ties + local_rank).cast("long").alias("RevenueRank"),
        (F.col("_prior_cnt") + F.row_number().over(in_order)).cast("long").alias("Position"),
        (F.col("_prior_sum") + F.sum(m).over(running)).cast(sum_type).alias("RunningRevenue"),
        (F.col("_prior_sum") - earlier_ties * m + ge_sum - (ge_count - local_rank + 1) * m)
        .cast(sum_type)
        .alias("GreaterRevenue"),
        F.col("_n").alias("ProductCount"),
        F.col("_total").alias("GrandRevenue"),
    )
