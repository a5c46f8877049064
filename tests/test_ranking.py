"""The partitioned ranking equals global windows, whatever the buckets."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import _range_buckets, rank_by_measure, rank_within_groups

COLUMNS = ["StockCode", "RevenueRank", "Position", "RunningRevenue", "GreaterRevenue", "ProductCount", "GrandRevenue"]


def rank_directly(df, measure="TotalRevenue", key="StockCode"):
    """The ranking columns from global windows, all in one task."""
    m = F.col(measure)
    by_value = Window.orderBy(m.desc())
    in_order = Window.orderBy(m.desc(), F.col(key).asc())
    everything = Window.partitionBy()
    peers = Window.partitionBy(m)
    rank = F.rank().over(by_value)
    return df.select(
        *df.columns,
        rank.cast("long").alias("RevenueRank"),
        F.row_number().over(in_order).cast("long").alias("Position"),
        F.sum(m).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("RunningRevenue"),
        (
            F.sum(m).over(by_value.rangeBetween(Window.unboundedPreceding, 0))
            - F.count(F.lit(1)).over(peers) * m
        ).alias("GreaterRevenue"),
        F.count(F.lit(1)).over(everything).cast("long").alias("ProductCount"),
        F.sum(m).over(everything).alias("GrandRevenue"),
    )


def _frame(spark, values):
    rows = [(f"P{i:04d}", Decimal(v).scaleb(-2)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "StockCode string, TotalRevenue decimal(38,4)")


def _rows(df):
    return sorted(tuple(r[c] for c in COLUMNS) for r in df.collect())


@settings(max_examples=8, deadline=None)
@given(
    values=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=60),
    buckets=st.integers(min_value=1, max_value=9),
)
def test_partitioned_equals_direct(spark, values, buckets):
    df = _frame(spark, values)
    assert _rows(rank_by_measure(df, buckets=buckets)) == _rows(rank_directly(df))


def test_rank_windows_are_partitioned(spark):
    df = _frame(spark, list(range(200)))
    plan = rank_by_measure(df, buckets=4)._jdf.queryExecution().executedPlan().toString()
    ranking_windows = [line for line in plan.splitlines() if "Window [" in line and ("rank(" in line or "row_number(" in line)]
    assert ranking_windows
    assert all("_bucket" in line for line in ranking_windows)


def test_large_tie_group_spans_buckets(spark):
    values = [500] * 150 + list(range(600, 650))
    df = _frame(spark, values)
    assert _rows(rank_by_measure(df, buckets=4)) == _rows(rank_directly(df))
    sum_type = df.select(F.sum("TotalRevenue")).schema[0].dataType
    spread = _range_buckets(df, "TotalRevenue", "StockCode", 4, sum_type)
    tied = spread.where(F.col("TotalRevenue") == Decimal("5.00")).groupBy("_bucket").count().collect()
    assert len(tied) >= 2
    assert max(r["count"] for r in tied) < 150


def _grouped_frame(spark, values, groups):
    rows = [(g, f"P{i:04d}", Decimal(v).scaleb(-2)) for i, (v, g) in enumerate(zip(values, groups))]
    return spark.createDataFrame(rows, "Country string, StockCode string, TotalRevenue decimal(38,4)")


@settings(max_examples=8, deadline=None)
@given(
    data=st.lists(
        st.tuples(st.integers(min_value=0, max_value=6), st.sampled_from(["UK", "UK", "UK", "France", None])),
        min_size=1,
        max_size=80,
    ),
    buckets=st.integers(min_value=2, max_value=9),
)
def test_grouped_ranking_equals_group_windows(spark, data, buckets):
    df = _grouped_frame(spark, [v for v, _ in data], [g for _, g in data])
    cols = ["Country"] + COLUMNS
    got = sorted((tuple(r[c] for c in cols) for r in rank_within_groups(df, "Country", buckets=buckets).collect()), key=repr)
    want = sorted((tuple(r[c] for c in cols) for r in rank_within_groups(df, "Country", buckets=1).collect()), key=repr)
    assert got == want


def test_grouped_direct_form_matches_global_ranking_per_group(spark):
    df = _grouped_frame(spark, [5, 5, 3, 9, 1, 5, 2], ["UK", "UK", "UK", "FR", "FR", None, None])
    grouped = {(r["Country"], r["StockCode"]): (r["RevenueRank"], r["RunningRevenue"]) for r in rank_within_groups(df, "Country", buckets=1).collect()}
    for country in ("UK", "FR", None):
        part = df.where(F.col("Country").eqNullSafe(F.lit(country)))
        for r in rank_directly(part).collect():
            assert grouped[(country, r["StockCode"])] == (r["RevenueRank"], r["RunningRevenue"])


def test_large_group_beside_many_small_ones_spreads_over_buckets(spark):
    values = [i % 7 for i in range(300)]
    groups = ["UK"] * 150 + [f"C{i:03d}" for i in range(150)]
    df = _grouped_frame(spark, values, groups)
    ranked = rank_within_groups(df, "Country", buckets=6)
    tasks = ranked.where("Country = 'UK'").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
    assert _rows(ranked) == _rows(rank_within_groups(df, "Country", buckets=1))
