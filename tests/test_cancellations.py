"""Cancellations take the sales that a list of open sales, searched one by one, gives them."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import RAW_SCHEMA
from ledgerlens.operators.cancellations import cancelled_sales
from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.plans import jobs
from ledgerlens.plans.tables import raw_lines


def line(invoice, date, quantity="3", code="85123", price="2.5", customer="12117.0", text="MUG", country="France"):
    return (invoice, code, text, quantity, date, price, customer, country)


def one_by_one(cancels, sales):
    """``cancels`` and ``sales`` as (date, invoice, customer, code, price, units); one result per cancellation."""
    taken, out = set(), []
    for c in sorted(cancels, key=lambda c: (c[0] or datetime.max, c[1])):
        able = [
            (s[0], s[1], i) for i, s in enumerate(sales)
            if i not in taken and None not in (s[0], c[0], c[2]) and s[2:] == c[2:] and s[0] <= c[0]
        ]
        best = max(able, default=(None, None, None))
        taken.add(best[2])
        out.append((*c, best[1], best[0]))
    return sorted(out, key=repr)


def found(rows):
    return sorted(
        [(r.CancelDate, r.CancelInvoice, r.CustomerID, r.StockCode, r.Price, r.Units, r.SaleInvoice, r.SaleDate) for r in rows], key=repr
    )


def check(spark, raw, cancels):
    names = ("InvoiceDate", "Invoice", "CustomerID", "StockCode", "Price", "Quantity")
    sales = [tuple(r) for r in clean_lines(raw).select(*names).collect()]
    rows = cancelled_sales(raw).collect()
    assert all(r.CancelledRevenue == r.Units * r.Price for r in rows)
    got = found(rows)
    assert got == one_by_one([g[:6] for g in got] if cancels is None else cancels, sales)
    return got


@pytest.mark.parametrize("seed", range(3))
def test_equals_search_one_by_one(spark, seed):
    rng = random.Random(seed)
    start, rows = datetime(2010, 1, 1), []
    for i in range(500):
        date = (start + timedelta(hours=rng.choice([0, 1, 1, 5, 24, 30, 100, 101]) + 24 * rng.randrange(6))).strftime("%Y-%m-%d %H:%M:%S")
        customer, text = rng.choice(["1.0", "1", "2"]), rng.choice("ab")
        if rng.random() < (0.3, 0.5, 0.7)[seed]:
            rows.append(line(f"C{rng.randrange(60)}", rng.choice([date] * 9 + [None, "not a date"]), "-3", customer=customer, text=text))
        else:
            rows.append(line(f"{rng.randrange(60)}", rng.choice([date] * 9 + [None]), "3", customer=customer, text=text))
    got = check(spark, spark.createDataFrame(rows, RAW_SCHEMA), None)
    assert len({g[:2] for g in got}) > 50 and {g[6] is None for g in got} == {True, False}


def test_only_equal_earlier_sales_count(spark):
    day = "2010-03-0{} 10:00:00".format
    rows = [
        line("1", day(1)), line("2", day(2)), line("3", day(5)), line("4", day(2), price="2.6"), line("5", day(2), "4"),
        line("C1", day(3), "-3"), line("C1", day(3), "-3"), line("C2", day(3), "-3", country="Spain"), line("C3", day(4), "-3"),
        line("C4", day(5), "-3"), line("C5", day(5), "-3", code="POST"), line("c6", day(5), "-3"), line("C7", day(5), "3"),
    ]
    got = found(cancelled_sales(spark.createDataFrame(rows, RAW_SCHEMA)).collect())
    assert {(g[1], g[6]) for g in got} == {("C1", "2"), ("C2", "1"), ("C3", None), ("C4", "3")} and len(got) == 4


def test_whole_table_and_empty_table(spark, sf001):
    raw = raw_lines(spark, sf001)
    got = check(spark, raw, None)
    assert len(got) == jobs.cancelled_sales(spark, sf001).count() > 0
    assert any(g[6] for g in got)
    assert cancelled_sales(raw.where(F.lit(False))).collect() == []
