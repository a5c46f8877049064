import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from golden import golden_raw
from ledgerlens.functions.columns import RAW_COLUMNS
from ledgerlens.operators import cleaning, pareto, profiles


@pytest.fixture(scope="module")
def raw(spark):
    return golden_raw(spark).cache()


def test_funnel_charges_first_failed_rule(raw):
    got = [(r.StageOrder, r.Stage, r.RowsRemoved) for r in cleaning.cleaning_funnel(raw).orderBy("StageOrder").collect()]
    assert got == [
        (1, "missing_key", 2),
        (2, "cancelled", 1),
        (3, "non_product", 5),
        (4, "non_positive", 3),
        (5, "missing_customer", 1),
        (6, "duplicate", 3),
    ]


def test_reconciliation_adds_up(raw):
    r = cleaning.row_reconciliation(raw).first()
    assert (r.RowsLoaded, r.RowsKept, r.RowsRemoved) == (22, 7, 15)
    funnel = cleaning.cleaning_funnel(raw).agg(F.sum("RowsRemoved")).first()[0]
    assert funnel == r.RowsRemoved


def test_clean_lines_normalise_before_collapse(raw):
    rows = cleaning.clean_lines(raw).collect()
    assert len(rows) == 7
    pins = sorted((r.Quantity, r.Price, r.LineRevenue) for r in rows if r.StockCode == "10005")
    # 0.5 units and a price of 0.00004 pass the positivity rule, then become 0.
    assert pins == [(0, Decimal("1.0000"), Decimal("0.0000")), (3, Decimal("0.0000"), Decimal("0.0000"))]
    lower_c = [r for r in rows if r.Invoice == "c500003"]
    assert len(lower_c) == 1 and lower_c[0].Quantity == 2 and lower_c[0].Country is None
    assert any(r.InvoiceDate is None for r in rows)


def test_rejected_lines_match_funnel(raw):
    counts = dict(cleaning.rejected_lines(raw).groupBy("reason").count().collect())
    assert counts == {"missing_key": 2, "cancelled": 1, "non_product": 5, "non_positive": 3, "missing_customer": 1}


def test_duplicate_groups_sum_to_duplicate_stage(raw):
    groups = cleaning.duplicate_line_groups(raw)
    assert groups.agg(F.sum(F.col("copies") - 1)).first()[0] == 3


def test_bad_date_on_kept_line_fails(spark):
    # A made-up line whose date text cannot be parsed, on a line that passes every rule.
    raw = spark.createDataFrame(
        [("1", "10001", "X", "1", "2010-02-30 09:00:00", "1.0", "1", "UK")],
        "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, "
        "Price string, Customer_ID string, Country string",
    )
    with pytest.raises(Exception):
        cleaning.clean_lines(raw).collect()


def test_profile_and_ranking(raw):
    lines = cleaning.clean_lines(raw)
    p = profiles.table_profile(lines).first()
    assert (p.Transactions, p.Customers, p.Products, p.Countries) == (7, 3, 5, 2)
    assert p["Revenue (GBP)"] == 100.0
    assert (p["Date from"], p["Date to"]) == ("2010-01-04 09:00:00", "2010-04-01 08:15:00")
    ranked = pareto.pareto_ranking(lines).collect()
    head = [(r.RevenueRank, r.StockCode, r.TotalRevenue, r["Cumulative Revenue %"], r.ParetoSegment) for r in ranked[:4]]
    assert head == [
        (1, "10001", 50.0, 50.0, "Top 10%"),
        (2, "100003", 20.0, 70.0, "Remaining 90%"),
        (2, "10002B", 20.0, 90.0, "Remaining 90%"),
        (4, "10004", 10.0, 100.0, "Remaining 90%"),
    ]
    assert ranked[0].ProductDescription == "red mug"


def test_profile_formatted_separators(spark):
    df = spark.createDataFrame(
        [("1", "10001", "X", 1, None, Decimal("1.0"), 1, "UK", Decimal("12345.678"))],
        "Invoice string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
        "Price decimal(18,4), CustomerID bigint, Country string, LineRevenue decimal(28,4)",
    )
    rows = {r.Metric: r.Value for r in profiles.profile_formatted(df).collect()}
    assert rows["Revenue (GBP)"] == "12,345.68"
    assert rows["Transactions"] == "1"
    assert rows["Date from"] is None


def test_named_date_format(spark):
    rows = [
        ("500001", "10001", "MUG", "2", "12/1/2009 7:45", "2.5", "12001.0", "UK"),
        ("500002", "10002", "CUP", "1", None, "1.0", "12002", "UK"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = {r.Invoice: r.InvoiceDate for r in cleaning.clean_lines(raw, "M/d/yyyy H:mm").collect()}
    assert got == {"500001": dt.datetime(2009, 12, 1, 7, 45), "500002": None}
    bad = spark.createDataFrame([("500003", "10003", "JUG", "1", "2009-12-01 07:45:00", "1", "12003", "UK")], raw.schema)
    with pytest.raises(Exception):
        cleaning.clean_lines(bad, "M/d/yyyy H:mm").collect()


@pytest.mark.parametrize("report", ["duplicate_line_groups", "cleaning_funnel", "clean_lines", "row_reconciliation"])
def test_lines_move_before_repeats_fold(raw, capsys, report):
    getattr(cleaning, report)(raw).explain()
    moves = capsys.readouterr().out.split("Exchange hashpartitioning(Invoice")[1:]
    assert moves and all("Aggregate(keys=[Invoice" not in plan.split("Exchange SinglePartition")[0] for plan in moves)
