from pyspark.sql import functions as F

from ledgerlens.operators import approximate, ranking
from ledgerlens.plans.tables import sales_lines


def test_product_orders_within_bounds(spark, sf001):
    lines = sales_lines(spark, sf001)
    exact = {r.StockCode: r.NumberOfOrders for r in ranking.product_revenue(lines).collect()}
    approx = {r.StockCode: r.ApproxOrders for r in approximate.approx_product_orders(lines).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03
    assert all(approx[k] == v for k, v in exact.items() if v < 100)


def test_product_orders_do_not_depend_on_the_join(spark, sf001, monkeypatch):
    lines = sales_lines(spark, sf001)
    usual = sorted(approximate.approx_product_orders(lines).collect())
    monkeypatch.setattr(approximate, "BROADCAST_LIMIT", 0)
    monkeypatch.setattr(approximate, "FREQUENT_PART", 50)
    assert sorted(approximate.approx_product_orders(lines).collect()) == usual


def test_top_products_are_heavy_hitters(spark, sf001):
    lines = sales_lines(spark, sf001)
    per = ranking.product_revenue(lines)
    total = float(per.agg(F.sum("TotalRevenue")).first()[0])
    shares = {r.StockCode: float(r.TotalRevenue) * 100 / total for r in per.collect()}
    listed = {r.StockCode for r in approximate.approx_top_products(lines).collect()}
    assert {k for k, s in shares.items() if s >= 1} <= listed
    assert all(shares[k] >= 0.5 for k in listed)


def test_cutoff_rank_near_cut(spark, sf001):
    lines = sales_lines(spark, sf001)
    r = approximate.approx_pareto_cutoff(lines).first()
    revs = sorted((float(x.TotalRevenue) for x in ranking.product_revenue(lines).collect()), reverse=True)
    rank = 1 + sum(1 for v in revs if v > r.threshold)
    assert abs(rank - r.cut) <= max(1, 0.01 * r.products) + 1
    assert r.top_products == sum(1 for v in revs if v >= r.threshold)
