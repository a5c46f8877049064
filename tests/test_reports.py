"""Reports without a SQL statement, checked against brute-force Python over small built lines.

The lines are invented for the test: 30 products over two trading years, with revenue ties, lines
without a date, exact repeats, one product sold in a single bulk order and two countries.
"""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_CEILING, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import SALES_SCHEMA
from ledgerlens.operators import pareto

TOP, REST = "Top 10%", "Remaining 90%"
SPLIT = dt.datetime(2010, 12, 1)


def _lines():
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        code = f"{20000 + rnd.randint(0, 28)}"
        qty = rnd.choice([1, 2, 3, 6, 12])
        price = Decimal(rnd.choice(["0.85", "1.25", "2.10", "2.95"]))
        year = rnd.choice([2010, 2011])
        month = rnd.randint(1, 11) if year == 2011 else rnd.randint(1, 12)
        when = None if i % 37 == 0 else dt.datetime(year if month < 12 else 2010, month, rnd.randint(1, 28), 10, 0)
        invoice = f"{500000 + i // 3}"
        country = "United Kingdom" if i % 4 else "France"
        rows.append((invoice, code, f"item {code}", qty, when, price, 12000 + i % 17, country, qty * price))
    # Two products with exactly equal revenue, and one sold once in bulk.
    rows.append(("600001", "30001", "tie a", 10, dt.datetime(2011, 3, 1), Decimal("5.00"), 13001, "France", Decimal("50.00")))
    rows.append(("600002", "30002", "tie b", 10, dt.datetime(2011, 3, 2), Decimal("5.00"), 13002, "France", Decimal("50.00")))
    rows.append(("600003", "30003", "bulk", 4000, dt.datetime(2010, 6, 1), Decimal("2.10"), 13003, "United Kingdom", Decimal("8400.00")))
    rows.extend(rows[:5])
    return rows


def _brute(rows):
    """Per product: revenue, orders, rank, segment; plus the total and product count."""
    rev, orders = defaultdict(Decimal), defaultdict(set)
    for r in rows:
        rev[r[1]] += r[8]
        orders[r[1]].add(r[0])
    n = len(rev)
    cut = int((Decimal("0.10") * n).to_integral_value(rounding=ROUND_CEILING))
    rank = {c: 1 + sum(1 for v in rev.values() if v > rev[c]) for c in rev}
    seg = {c: TOP if rank[c] <= cut else REST for c in rev}
    return rev, orders, rank, seg


def _money(d):
    return float(d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def rows():
    return _lines()


@pytest.fixture(scope="module")
def lines(spark, rows):
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_curve_follows_revenue_order(lines, rows):
    rev, _, _, _ = _brute(rows)
    total = sum(rev.values())
    order = sorted(rev, key=lambda c: (-rev[c], c))
    running, expected = Decimal(0), []
    for pos, code in enumerate(order, start=1):
        running += rev[code]
        expected.append((pos, code, _money(rev[code]), round(float(running * 100 / total), 4)))
    got = [tuple(r) for r in pareto.pareto_curve(lines).collect()]
    assert [g[:3] for g in got] == [e[:3] for e in expected]
    assert all(abs(g[3] - e[3]) < 1e-9 for g, e in zip(got, expected))


def test_bulk_outliers_are_single_order_top_products(lines, rows):
    _, orders, _, seg = _brute(rows)
    flagged = pareto.flag_bulk_orders(pareto.ranked_products(lines)).where("IsBulkOutlier")
    got = {r["StockCode"] for r in flagged.collect()}
    assert got == {c for c in seg if seg[c] == TOP and len(orders[c]) <= 1}
    assert "30003" in got


def test_each_year_is_ranked_on_its_own(lines, rows):
    expected = set()
    for year, keep in ((1, lambda d: d < SPLIT), (2, lambda d: d >= SPLIT)):
        _, _, rank, seg = _brute([r for r in rows if r[4] is not None and keep(r[4])])
        expected |= {(year, c, rank[c], seg[c]) for c in rank}
    got = pareto.pareto_by_year(lines).select("year", "StockCode", "RevenueRank", "ParetoSegment")
    assert {tuple(r) for r in got.collect()} == expected


def test_migration_compares_the_two_years(lines, rows):
    years = {}
    for year, keep in ((1, lambda d: d < SPLIT), (2, lambda d: d >= SPLIT)):
        years[year] = _brute([r for r in rows if r[4] is not None and keep(r[4])])[3]
    expected = set()
    for code in set(years[1]) | set(years[2]):
        a, b = years[1].get(code), years[2].get(code)
        change = "entered" if b == TOP and a != TOP else "left" if a == TOP and b != TOP else "unchanged"
        expected.add((code, a, b, change))
    assert {tuple(r) for r in pareto.segment_migration(lines).collect()} == expected


def test_pivot_sums_revenue_per_country_and_segment(lines, rows):
    _, _, _, seg = _brute(rows)
    sums = defaultdict(Decimal)
    for r in rows:
        sums[(r[7], seg[r[1]])] += r[8]
    countries = sorted({r[7] for r in rows})
    expected = {
        (c, _money(sums[(c, TOP)]) if (c, TOP) in sums else None, _money(sums[(c, REST)]) if (c, REST) in sums else None)
        for c in countries
    }
    got = pareto.revenue_pivot(lines).select("Country", F.col(f"`{TOP}`"), F.col(f"`{REST}`"))
    assert {tuple(r) for r in got.collect()} == expected
