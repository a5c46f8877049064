"""File sources and ingest jobs over delivered bytes built in the tests (all lines made up)."""

import datetime as dt
from pathlib import Path

import pytest

from golden import golden_bytes
from ledgerlens.functions.columns import YEAR_SHEETS
from ledgerlens.plans import ingest
from ledgerlens.sources.delimited import csv_lines
from ledgerlens.sources.workbooks import sheet_lines
from workbook_writer import make_workbook

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
# 2010-01-04 09:00:00 as a serial day number in the 1900 and 1904 date systems.
SERIAL_1900 = 40182.375
SERIAL_1904 = SERIAL_1900 - 1462


def listing(spark, files):
    rows = [(p, dt.datetime(2010, 5, 1, 0, 0, i), len(c), bytearray(c)) for i, (p, c) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp_ntz, length bigint, content binary")


def test_csv_reads_by_header_and_nulls_tokens(spark):
    reordered = "Country,Customer ID,Invoice,InvoiceDate,StockCode,Description,Price,Quantity\r\nFrance,12001.0,500001,2010-01-04 09:00:00,10001,\"A \"\"B\"\", C\",2.5,3\r\nN/A,NA,500002,,10002,x,1,1\r\n"
    rows = csv_lines(listing(spark, [("/d/a.csv", reordered.encode("latin-1"))])).orderBy("record").collect()
    assert rows[0].Invoice == "500001" and rows[0].Description == 'A "B", C' and rows[0].Country == "France"
    assert rows[0].Quantity == "3" and rows[0].Customer_ID == "12001.0"
    assert rows[1].Country is None and rows[1].Customer_ID is None and rows[1].InvoiceDate is None


def test_ingest_csv_refuses_bad_header_and_replaces_table(spark, scratch_dir):
    bad = b"Invoice,StockCode,Description,Quantity,InvoiceDate,customer id,Country\n1,10001,x,1,2010-01-01 00:00:00,1,UK\n"
    files = listing(spark, [("/d/golden.csv", golden_bytes()), ("/d/bad.CSV", bad)])
    table = f"{scratch_dir}/sales"
    report = ingest.ingest_csv_files(files, table)
    assert (report.rows_loaded, report.rows_kept) == (22, 7)
    rejected = report.rejected_files.collect()
    assert [(r.path, r.missing_columns) for r in rejected] == [("/d/bad.CSV", ["Customer ID", "Price"])]
    assert report.table.count() == 7
    # A second load with fewer lines leaves only its own rows.
    small = "\n".join(golden_bytes().decode("latin-1").split("\n")[:3]) + "\n"
    report2 = ingest.ingest_csv_files(listing(spark, [("/d/x.csv", small.encode("latin-1"))]), table)
    assert report2.table.count() == 1


def test_fraction_seconds_collapse_after_cut(spark, scratch_dir):
    text = ",".join(HEADER) + "\n" + "1,10001,x,1,2010-01-04 09:00:00.250,1,1,UK\n" + "1,10001,x,1,2010-01-04 09:00:00,1,1,UK\n"
    report = ingest.ingest_csv_files(listing(spark, [("/d/f.csv", text.encode())]), f"{scratch_dir}/t")
    rows = report.table.collect()
    assert len(rows) == 2 and rows[0].InvoiceDate == rows[1].InvoiceDate == dt.datetime(2010, 1, 4, 9, 0, 0)


def _sheets(date, country=True):
    header = HEADER if country else HEADER[:-1]
    line = [500001, "10001", "RED MUG", 10, ("date", date), 2.5, 12001, "France"]
    other = [500002, 10002, "CUP", 1, ("date", date), 1, 12002.0, "UK"]
    second = [r[:-1] if not country else r for r in (line, other)]
    return {YEAR_SHEETS[0]: [header if country else HEADER, line], YEAR_SHEETS[1]: [header, *second], "Notes": [["ignored"]]}


def test_workbook_cells_become_text(spark):
    book = make_workbook(_sheets(SERIAL_1904), date1904=True)
    rows = sheet_lines(listing(spark, [("/d/w.xlsx", book)])).orderBy("sheet", "record").collect()
    assert len(rows) == 3
    first = rows[0]
    assert (first.Invoice, first.Quantity, first.Price, first.Customer_ID) == ("500001", "10", "2.5", "12001")
    assert first.InvoiceDate == "2010-01-04 09:00:00"
    assert rows[2].StockCode == "10002" and rows[2].Customer_ID == "12002"


def test_ingest_workbooks_unites_sheets_by_name(spark, scratch_dir):
    book = make_workbook(_sheets(SERIAL_1900, country=False))
    report = ingest.ingest_workbooks(listing(spark, [("/d/w.xlsx", book)]), f"{scratch_dir}/t")
    assert (report.rows_loaded, report.rows_kept) == (3, 3)
    assert sorted(r.Country or "" for r in report.table.collect()) == ["", "", "France"]


def test_line_in_both_sheets_is_stored_once(spark, scratch_dir):
    book = make_workbook(_sheets(SERIAL_1900))
    report = ingest.ingest_workbooks(listing(spark, [("/d/w.xlsx", book)]), f"{scratch_dir}/t")
    assert (report.rows_loaded, report.rows_kept) == (3, 2)


def test_workbook_without_year_sheet_fails(spark, scratch_dir):
    book = make_workbook({YEAR_SHEETS[0]: [HEADER, [1, "10001", "x", 1, ("date", SERIAL_1900), 1, 1, "UK"]]})
    with pytest.raises(ValueError):
        ingest.ingest_workbooks(listing(spark, [("/d/w.xlsx", book)]), f"{scratch_dir}/t")


def test_preferred_sources_and_schema_check(spark, scratch_dir):
    book = make_workbook(_sheets(SERIAL_1900))
    files = listing(spark, [("/d/golden.csv", golden_bytes()), ("/d/golden.xlsx", book), ("/d/only.xlsx", book)])
    report, per_file = ingest.ingest_preferred_sources(files, f"{scratch_dir}/t")
    got = {r.path: (r.chosen, r.rows_loaded) for r in per_file.collect()}
    assert got == {"/d/golden.csv": (True, 22), "/d/golden.xlsx": (False, 0), "/d/only.xlsx": (True, 3)}
    assert report.rows_loaded == 25
    check = {r.path: (r.missing_sheets, r.missing_columns, r.valid) for r in ingest.validate_source_schema(files).collect()}
    assert check["/d/golden.csv"] == ([], [], True)
    assert check["/d/only.xlsx"] == ([], [], True)


def test_file_reconciliation_counts(spark):
    bad = b"Invoice,StockCode\n1,2\n3,4\n"
    files = listing(spark, [("/d/golden.csv", golden_bytes()), ("/d/bad.csv", bad)])
    got = {r.path: (r.accepted, r.rows_loaded, r.rows_passed, r.rows_failed) for r in ingest.file_reconciliation(files).collect()}
    assert got == {"/d/golden.csv": (True, 22, 10, 12), "/d/bad.csv": (False, 2, 0, 0)}


def test_workbook_reconciliation_counts(spark):
    sheets = _sheets(SERIAL_1900)
    cancelled = ["C500003", "10003", "MUG", -1, ("date", SERIAL_1900), 2.5, 12003, "UK"]
    sheets[YEAR_SHEETS[0]] = [*sheets[YEAR_SHEETS[0]], cancelled]
    half = {YEAR_SHEETS[0]: [HEADER, [500004, "10004", "JUG", 2, ("date", SERIAL_1900), 3, 12004, "UK"]]}
    files = listing(spark, [("/d/w.xlsx", make_workbook(sheets)), ("/d/half.xlsx", make_workbook(half))])
    got = {
        (r.path, r.sheet): (r.present, r.rows_loaded, r.rows_passed, r.rows_failed)
        for r in ingest.workbook_reconciliation(files).collect()
    }
    assert got == {
        ("/d/w.xlsx", YEAR_SHEETS[0]): (True, 2, 1, 1),
        ("/d/w.xlsx", YEAR_SHEETS[1]): (True, 2, 2, 0),
        ("/d/half.xlsx", YEAR_SHEETS[0]): (True, 1, 1, 0),
        ("/d/half.xlsx", YEAR_SHEETS[1]): (False, 0, 0, 0),
    }


def test_load_raw_prefers_csv_and_reports_missing_path(spark, scratch_dir):
    folder = Path(scratch_dir) / "drop"
    folder.mkdir()
    (folder / "golden.csv").write_bytes(golden_bytes())
    (folder / "golden.xlsx").write_bytes(make_workbook(_sheets(SERIAL_1900)))
    (folder / "only.xlsx").write_bytes(make_workbook(_sheets(SERIAL_1900)))
    lines = ingest.load_raw(spark, str(folder))
    assert lines.columns == ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country"]
    assert lines.count() == 22 + 3
    with pytest.raises(FileNotFoundError):
        ingest.load_raw(spark, str(folder / "absent"))
