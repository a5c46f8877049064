"""Baskets, the dashboard cube and the forecast on small tables, and their promises on whole ones."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import SALES_SCHEMA
from ledgerlens.operators import baskets
from ledgerlens.operators.baskets import bought_together
from ledgerlens.operators.cube import dashboard_cube
from ledgerlens.operators.demand import demand_forecast
from ledgerlens.plans import jobs
from ledgerlens.plans.tables import sales_lines

DAY = datetime(2011, 12, 9, 12)


def sale(invoice, code, date=DAY, units=1, customer=1, country="France"):
    return (invoice, code, "MUG", units, date, Decimal("1.0"), customer, country, Decimal(units))


def table(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_pair_exactly_at_the_minimum_is_kept(spark, monkeypatch):
    rows = [sale(str(i), "10000") for i in range(200)] + [sale("0", c) for c in ("20000", "30000")]
    rows += [sale("1", "20000"), sale("1", "20000", units=5), sale("2", "40000")]
    want = [("10000", "20000", 2, 1.0, 1.0, 100.0, 1.0)]
    assert [tuple(r) for r in bought_together(table(spark, rows)).collect()] == want
    monkeypatch.setattr(baskets, "BROADCAST_PRODUCTS", 0)
    assert [tuple(r) for r in bought_together(table(spark, rows)).collect()] == want
    assert bought_together(table(spark, rows), 1.5).collect() == []
    assert bought_together(table(spark, [])).collect() == []


def test_huge_basket_keeps_only_frequent_products(spark):
    rows = [sale("big", str(10_000 + i)) for i in range(3_000)] + [sale(str(i), c) for i in range(250) for c in ("10001", "10002")]
    got = {(r.product_a, r.product_b): r.orders for r in bought_together(table(spark, rows)).collect()}
    assert got == {("10001", "10002"): 251}


def test_cube_tells_null_groups_from_subtotals(spark):
    rows = [sale("1", "10000"), sale("1", "10000"), sale("2", "10000", None, 2, 2, None), sale("3", "20000", customer=2)]
    got = {tuple(r)[:6]: tuple(r)[6:] for r in dashboard_cube(table(spark, rows)).collect()}
    assert got[False, False, False, None, None, None] == (4, 5, 5, 3, 2, 2)
    assert got[True, False, False, None, None, None] == (1, 2, 2, 1, 1, 1)
    assert got[False, True, False, None, "France", None] == (3, 3, 3, 2, 2, 2)
    assert got[False, True, True, None, None, "Top 10%"] == (1, 2, 2, 1, 1, 1)
    assert len(got) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert dashboard_cube(table(spark, [])).collect() == []


def test_cube_reads_the_lines_once_besides_ranking(spark, sf001):
    plan = dashboard_cube(sales_lines(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("InvoiceDate#") and plan.count("Relation [") == 1


def forecasts(spark, lines):
    return {r.StockCode: (r.ActualUnits, r.BacktestUnits, r.ForecastUnits) for r in demand_forecast(lines).collect()}


def test_last_window_does_not_influence_the_backtest(spark, sf001):
    lines = sales_lines(spark, sf001)
    recent = F.col("InvoiceDate") >= F.lit("2011-11-12").cast("timestamp_ntz")
    assert str(lines.agg(F.max("InvoiceDate")).first()[0])[:10] == "2011-12-09"
    before = forecasts(spark, lines)
    after = forecasts(spark, lines.withColumn("Quantity", F.when(recent, F.col("Quantity") * 1000 + 7).otherwise(F.col("Quantity"))))
    assert {k: v[1] for k, v in before.items()} == {k: v[1] for k, v in after.items()}
    assert before != after


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_nothing_and_repetition(spark, data_root, scale):
    lines = sales_lines(spark, f"{data_root}/{scale}")
    end = lines.agg(F.to_date(F.max("InvoiceDate"))).first()[0]
    ago = F.datediff(F.lit(end), F.to_date("InvoiceDate"))
    sums = [F.coalesce(F.sum(F.when(ago.between(a, a + 27), F.col("Quantity"))), F.lit(0)) for a in (0, 28)]
    units = {r[0]: r[1:] for r in lines.where("InvoiceDate is not null").groupBy("StockCode").agg(*sums).collect()}
    got = {r.StockCode: r for r in jobs.demand_forecast(spark, f"{data_root}/{scale}").collect()}
    assert got.keys() == units.keys()
    assert all(r.ActualUnits == units[c][0] and r.BacktestUnits >= 0 and r.ForecastUnits >= 0 for c, r in got.items())
    error = sum(abs(r.BacktestUnits - r.ActualUnits) for r in got.values())
    assert error <= sum(a for a, _ in units.values()) and error <= sum(abs(a - b) for a, b in units.values())


def test_forecast_of_steady_sales_and_short_tables(spark):
    steady = [sale(str(i), "10000", DAY - timedelta(days=7 * i), 5) for i in range(60)]
    bulk = [sale("x", "20000", DAY - timedelta(days=40), 900), sale("y", "30000", None)]
    assert forecasts(spark, table(spark, steady + bulk)) == {"10000": (20, 20.0, 20.0), "20000": (0, 0.0, 0.0)}
    assert forecasts(spark, table(spark, [sale("1", "10000")])) == {"10000": (1, 0.0, 1.0)}
    assert forecasts(spark, table(spark, [])) == {}
