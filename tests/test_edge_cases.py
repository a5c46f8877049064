"""Cases at the edge of the rules, each with its answer worked out by hand."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from workbook_writer import make_workbook

from ledgerlens.functions.columns import REQUIRED_SOURCE_COLUMNS, SALES_SCHEMA, YEAR_SHEETS
from ledgerlens.operators import pareto
from ledgerlens.plans import ingest, jobs
from ledgerlens.sources.workbooks import sheet_lines

FILES = "path string, modificationTime timestamp_ntz, length long, content binary"


def _files(spark, contents):
    rows = [(path, dt.datetime(2011, 1, 1), len(data), data) for path, data in contents.items()]
    return spark.createDataFrame(rows, FILES)


def _sales(rows):
    """(invoice, product, revenue) as stored lines."""
    when = dt.datetime(2011, 1, 5, 9)
    return [(i, c, f"item {c}", 1, when, Decimal(r), 12000, "France", Decimal(r)) for i, c, r in rows]


def test_csv_field_of_any_length_and_any_column_order(spark, scratch_dir):
    long = "x" * 200_000
    names = list(REQUIRED_SOURCE_COLUMNS)
    values = dict(zip(names, ["536365", "85123", long, "6", "2010-12-01 08:26:00", "2.55", "17850.0", "France"], strict=True))
    turned = names[::-1]
    files = {
        "/in/a.csv": f"{','.join(names)}\n{','.join(values[n] for n in names)}\n".encode("latin-1"),
        "/in/b.csv": f"{','.join(turned)}\r\n{','.join(values[n] for n in turned).replace('536365', '536366')}\r\n".encode("latin-1"),
    }
    report = ingest.ingest_csv_files(_files(spark, files), f"{scratch_dir}/table")
    rows = {r.Invoice: r for r in report.table.collect()}
    assert set(rows) == {"536365", "536366"} and all(r.Description == long and r.Quantity == 6 for r in rows.values())
    ingest.write_report(report, f"{scratch_dir}/table.load")
    assert spark.read.parquet(f"{scratch_dir}/table.load/counts").first() == (2, 2, 0)
    assert spark.read.parquet(f"{scratch_dir}/table.load/profile").count() == 1


def _with_sheet(book, number, xml):
    """The workbook with the rows of one sheet replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if name.endswith(f"sheet{number}.xml"):
                text = data.decode()
                data = f"{text[: text.index('<sheetData>') + 11]}{xml}{text[text.index('</sheetData>') :]}".encode()
            new.writestr(name, data)
    return out.getvalue()


def test_workbook_cells_without_reference_inline_blanks_and_iso_dates(spark):
    header = list(REQUIRED_SOURCE_COLUMNS)
    text = lambda v: f'<c t="inlineStr"><is><t>{v}</t></is></c>'
    row = [text("536365"), text("85123"), "<c/>", "<c><v>6</v></c>", '<c t="d"><v>2010-12-01T08:26:00.6</v></c>', "<c><v>2.5</v></c>", text(""), text("France")]
    xml = f"<row>{''.join(map(text, header))}</row><row>{''.join(row)}</row>"
    book = _with_sheet(make_workbook({name: [header] for name in YEAR_SHEETS}), 1, xml)
    (line,) = sheet_lines(_files(spark, {"/in/a.xlsx": book}), YEAR_SHEETS).collect()
    assert (line.Invoice, line.StockCode, line.Description, line.Quantity) == ("536365", "85123", None, "6")
    assert (line.InvoiceDate, line.Price, line.Customer_ID, line.Country) == ("2010-12-01 08:26:01", "2.5", None, "France")


def test_workbook_load_keeps_fractions_of_a_second(spark, scratch_dir):
    header = list(REQUIRED_SOURCE_COLUMNS)
    line = ["536365", "85123", "cup", 6, "2010-12-01 08:26:00.25", 2.5, 17850, "France"]
    book = make_workbook({YEAR_SHEETS[0]: [header, line], YEAR_SHEETS[1]: [header]})
    table = ingest.ingest_workbooks(_files(spark, {"/in/a.xlsx": book}), f"{scratch_dir}/table").table
    assert table.first().InvoiceDate == dt.datetime(2010, 12, 1, 8, 26, 0, 250_000)


def test_a_share_of_exactly_the_limit_is_in_the_next_class(spark):
    lines = spark.createDataFrame(_sales([("1", "10001", "26598.4688"), ("2", "10002", "6649.6172")]), SALES_SCHEMA)
    found = {r.StockCode: r["class"] for r in pareto.abc_classification(lines).collect()}
    assert found == {"10001": "A", "10002": "B"}


@pytest.fixture()
def small(spark, scratch_dir):
    rows = [("1", "10001", "60"), ("2", "10001", "10"), ("3", "10002", "20"), ("3", "10003", "10")]
    spark.createDataFrame(_sales(rows), SALES_SCHEMA).write.parquet(f"{scratch_dir}/ledger_lines.parquet")
    return scratch_dir


def test_reports_of_a_small_table(spark, small):
    flags = {r.StockCode: r.IsBulkOutlier for r in jobs.bulk_order_outliers(spark, small).collect()}
    assert flags == {"10001": False, "10002": False, "10003": False}
    index = jobs.revenue_concentration_index(spark, small).first().asDict()
    assert any(abs(v - 0.54) < 1e-9 for v in index.values() if isinstance(v, float))  # 0.7^2 + 0.2^2 + 0.1^2
    cut = {r.threshold: r.products_needed for r in jobs.revenue_share_cutoff(spark, small).collect()}
    assert cut == {50.0: 1, 80.0: 2, 95.0: 3}
    points = {r.fraction: (r.cut, r.revenue_share) for r in jobs.concentration_curve_points(spark, small).collect()}
    assert points[0.1] == (1, 70.0) and points[0.5] == (2, 90.0)
    singles = {r.StockCode: (r.Invoice, r.RevenueRank) for r in jobs.single_order_products(spark, small).collect()}
    assert singles == {"10002": ("3", 2), "10003": ("3", 3)}
    reach = {r.ParetoSegment: (r.Customers, r.Invoices, r.Lines) for r in jobs.segment_customer_reach(spark, small).collect()}
    assert reach == {"Top 10%": (1, 2, 2), "Remaining 90%": (1, 1, 2)}
    (mix,) = jobs.customer_segment_mix(spark, small).collect()
    assert (mix.TotalRevenue, mix.TopRevenue, mix.top_share) == (100.0, 70.0, 70.0)
    assert {r.StockCode for r in jobs.sliced_country_pareto(spark, small, ("France",)).collect()} == {"10001", "10002", "10003"}
    assert jobs.sliced_country_pareto(spark, small, ("Spain",)).collect() == []


def test_lookups_in_an_empty_table_return_nothing(spark, scratch_dir):
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(f"{scratch_dir}/ledger_lines.parquet")
    for lookup in (jobs.invoice_lookup, jobs.customer_lookup, jobs.product_lookup):
        assert lookup(spark, scratch_dir).collect() == []


def test_revenue_alone_is_summed_without_grouping_by_invoice(spark, small):
    from ledgerlens.operators.ranking import product_revenue

    lines = spark.read.parquet(f"{small}/ledger_lines.parquet")
    plan = product_revenue(lines, figures=("TotalRevenue",))._jdf.queryExecution().executedPlan().toString()
    assert "Invoice" not in plan and "Description" not in plan and plan.count("FileScan") == 1


def test_ingested_files_are_published_from_the_stored_table(spark, scratch_dir):
    from ledgerlens.plans.publish import publish_report

    line = "{i},{c},cup,{q},2010-12-01 08:26:00,2.00,17850.0,France"
    body = "\n".join([",".join(REQUIRED_SOURCE_COLUMNS), line.format(i=1, c="10001", q=9), line.format(i=2, c="10002", q=1)])
    ingest.ingest_csv_files(_files(spark, {"/in/a.csv": body.encode()}), f"{scratch_dir}/table")
    stored = spark.read.parquet(f"{scratch_dir}/table")
    publish_report(spark, stored, f"{scratch_dir}/report").collect()
    (top,) = spark.read.parquet(f"{scratch_dir}/report/Pareto_Detail").collect()
    assert (top.StockCode, top.TotalRevenue) == ("10001", 18.0)
    assert spark.read.parquet(f"{scratch_dir}/report/Pareto_Summary").count() == 2
