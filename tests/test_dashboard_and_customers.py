"""Slicers equal direct filters, range profiles equal the lines, and effects add up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.columns import SALES_SCHEMA
from ledgerlens.functions.expressions import month_text
from ledgerlens.operators.articles import split_products
from ledgerlens.operators.cube import dashboard_cube
from ledgerlens.operators.month_summaries import month_range_profile, write_month_summaries
from ledgerlens.operators.pareto import ranked_products
from ledgerlens.operators.revenue_changes import revenue_change_drivers
from ledgerlens.operators.slicers import SLICERS, slicer_counts
from ledgerlens.plans import jobs
from ledgerlens.plans.tables import sales_lines


def test_slicers_equal_direct_filters(spark, sf001):
    lines = sales_lines(spark, sf001)
    placed = lines.join(ranked_products(lines).select("StockCode", "ParetoSegment"), "StockCode")
    placed = placed.withColumn("month", month_text(F.col("InvoiceDate"))).toPandas()
    selections = jobs.DEFAULT_SELECTIONS | {4: {"Country": [None, "France"], "month": [None], "StockCode": []}}
    got = {(r.selection, r.slicer, r.item): r for r in slicer_counts(lines, selections).collect()}
    want = 0
    for number, selection in selections.items():
        for slicer in SLICERS:
            meets = placed
            for other, items in selection.items():
                if other != slicer and items:
                    column = meets[other]
                    meets = meets[column.isin([i for i in items if i]) | (column.isna() if None in items else False)]
            held = {None if k != k else k: v for k, v in meets.groupby(slicer, dropna=False)["LineRevenue"].agg(["size", "sum"]).iterrows()}
            for item in placed[slicer].astype(object).where(placed[slicer].notna(), None).unique():
                row, want = got[number, slicer, item], want + 1
                lines_held, revenue = held.get(item, (0, Decimal(0)))
                assert (row.Lines, row.Revenue, row.chosen) == (lines_held, revenue, item in selection.get(slicer, []))
    assert want == len(got)


def test_month_ranges_equal_the_lines(spark, sf001, scratch_dir):
    lines = sales_lines(spark, sf001)
    odd = [("1", "10000", None, 1, datetime(2012, 2, 1), Decimal(1), None, c, Decimal(1)) for c in ("", None, "X")]
    lines = lines.union(spark.createDataFrame(odd, SALES_SCHEMA))
    write_month_summaries(lines, f"{scratch_dir}/months")
    stored = spark.read.parquet(f"{scratch_dir}/months")
    months = sorted(r.month for r in stored.select("month").collect())
    got = {(r.first_month, r.last_month): r for r in month_range_profile(spark, f"{scratch_dir}/months").collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    month = month_text(F.col("InvoiceDate"))
    for first, last in [(months[0], months[-1]), (months[3], months[9]), (months[-1], months[-1])]:
        part = lines.where(month.between(first, last))
        want = part.agg(
            F.count("*"), *[F.count_distinct(c) for c in ("CustomerID", "StockCode", "Country")],
            F.round(F.sum("LineRevenue"), 2).cast("double"), F.min("InvoiceDate"), F.max("InvoiceDate"),
        ).first()
        row = tuple(got[first, last])[2:]
        assert (row[0], *row[4:]) == (want[0], *want[4:])
        assert all(a == b if b < 100 else abs(a - b) <= 0.05 * b for a, b in zip(row[1:4], want[1:4]))


def test_effects_add_up(spark, sf001):
    rows = revenue_change_drivers(sales_lines(spark, sf001)).collect()
    assert all(r.volume_effect + r.price_effect + r.range_effect == r.SecondRevenue - r.FirstRevenue for r in rows)

    def line(code, year, units, revenue):
        return ("1", code, None, units, datetime(year, 6, 1), Decimal(1), 1, None, Decimal(revenue))

    made = [line("a", 2010, 8, "0.01"), line("a", 2011, 4, "0.02"), line("b", 2010, 3, "3"), line("b", 2011, 0, "1"), line("c", 2011, 1, "2")]
    got = {r.StockCode: tuple(map(float, r[3:])) for r in revenue_change_drivers(spark.createDataFrame(made, SALES_SCHEMA)).collect()}
    # Half a cent less volume rounds away from zero.
    assert got == {"a": (-0.01, 0.02, 0.0), "b": (0.0, 0.0, -2.0), "c": (0.0, 0.0, 2.0)}


def test_case_and_spacing_do_not_split_articles(spark):
    texts = {"10000": ["Mug", " mug\u00a0", "CUP"], "10001": ["MUG", None], "10002": ["b  a", "A"], "10003": ["B A"], "10004": ["?", "B\ta"], "10005": [" ", None]}
    rows = [("1", c, t, 1, None, Decimal(1), 1, None, Decimal(c[-1]) + 1) for c, ts in texts.items() for t in ts]
    got = {r.Name: tuple(r)[1:] for r in split_products(spark.createDataFrame(rows, SALES_SCHEMA)).collect()}
    assert got == {"MUG": (["10000", "10001"], 7, 4, 3), "B A": (["10002", "10003", "10004"], 20, 2, 1)}


def test_empty_table(spark, scratch_dir):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    write_month_summaries(empty, f"{scratch_dir}/months")
    assert month_range_profile(spark, f"{scratch_dir}/months").collect() == []
    assert slicer_counts(empty, {1: {}}).collect() == revenue_change_drivers(empty).collect() == split_products(empty).collect() == []


def test_cube_moves_rows_of_all_subsets_before_they_fold(spark, sf001, capsys):
    dashboard_cube(sales_lines(spark, sf001)).explain()
    moves = capsys.readouterr().out.split("Exchange hashpartitioning(by_month")
    assert len(moves) == 3 and "Aggregate(keys=[by_month" not in moves[-1]
