"""Ingest jobs: delivered files -> validated, cleaned, stored sales table.

Each job is one lazy plan from the file listing to the staging write of the
stored table: decode files on executors, check headers, clean, collapse
repeats, cut dates to whole seconds.  Counts of lines loaded and kept are
gathered with ``DataFrame.observe`` during that same write, so reporting
costs no second pass over the files.  The table is replaced only after the
new rows are complete (see ``plans.storage.replace_table``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import RAW_COLUMNS, REQUIRED_SOURCE_COLUMNS, YEAR_SHEETS
from ledgerlens.functions.expressions import whole_seconds
from ledgerlens.operators.cleaning import clean_lines, rejection_reason
from ledgerlens.operators.profiles import table_profile
from ledgerlens.plans.storage import materialize, read_table, replace_table
from ledgerlens.sources.delimited import CSV_ENCODING, accepted_csv_lines, csv_header_check, csv_lines
from ledgerlens.sources.files import chosen_files, csv_files, list_files, preferred_sources, workbook_files
from ledgerlens.sources.workbooks import sheet_headers, sheet_lines, workbook_check


@dataclass
class LoadReport:
    """What a load did: counts, the stored table and its profile.

    ``rejected_files`` is a DataFrame of files refused for missing columns
    (path, missing_columns); it stays lazy, so a caller can write or show it.
    """

    rows_loaded: int
    rows_kept: int
    table: DataFrame
    profile: DataFrame
    rejected_files: DataFrame | None = None
    extra: dict = field(default_factory=dict)

    @property
    def rows_removed(self) -> int:
        return self.rows_loaded - self.rows_kept


def stored_rows(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Raw lines cleaned for storage: cleaned, repeats collapsed, then dates cut to seconds.

    The cut comes after the collapse, so lines that differed only below the
    second are stored twice.
    """
    return clean_lines(raw, date_format).withColumn("InvoiceDate", whole_seconds(F.col("InvoiceDate")))


def load_lines(
    raw: DataFrame,
    table_path: str,
    rejected_files: DataFrame | None = None,
    date_format: str | None = None,
    cut_seconds: bool = True,
) -> LoadReport:
    """Clean raw lines and replace the stored table with them; count while writing.

    ``cut_seconds`` drops fractions of a second from stored dates.
    """
    loaded = Observation("rows_loaded")
    kept = Observation("rows_kept")
    counted = raw.observe(loaded, F.count(F.lit(1)).alias("n"))
    clean = stored_rows(counted, date_format) if cut_seconds else clean_lines(counted, date_format)
    rows = clean.observe(kept, F.count(F.lit(1)).alias("n"))
    replace_table(rows, table_path)
    table = read_table(raw.sparkSession, table_path)
    return LoadReport(
        rows_loaded=int(loaded.get.get("n", 0)),
        rows_kept=int(kept.get.get("n", 0)),
        table=table,
        profile=table_profile(table),
        rejected_files=rejected_files,
    )


def write_report(report: LoadReport, path: str) -> None:
    """Write what a load did as three small datasets under the new folder ``path``: counts, profile, rejected files."""
    spark = report.table.sparkSession
    counts = [(report.rows_loaded, report.rows_kept, report.rows_removed)]
    spark.createDataFrame(counts, "rows_loaded long, rows_kept long, rows_removed long").write.parquet(f"{path}/counts")
    report.profile.write.parquet(f"{path}/profile")
    if report.rejected_files is not None:
        report.rejected_files.write.parquet(f"{path}/rejected_files")


def ingest_csv_files(
    files: DataFrame, table_path: str, encoding: str = CSV_ENCODING, date_format: str | None = None
) -> LoadReport:
    """Load every CSV file of a listing into the stored table.

    Files whose header lacks a required name are refused whole and listed in
    the report's ``rejected_files``.  ``date_format`` names the layout of the
    files' date text when it is not ``yyyy-MM-dd HH:mm:ss``.
    """
    lines, check = accepted_csv_lines(csv_files(files), encoding)
    rejected = check.where(~F.col("accepted")).select("path", "missing_columns")
    return load_lines(lines.select(*RAW_COLUMNS), table_path, rejected, date_format)


def _require_year_sheets(files: DataFrame, sheets) -> None:
    """Fail unless every workbook holds the year sheets and their headers name every required column.

    Names are checked over the union of all sheets read, as the lines are
    united before validation.  Only one summary row reaches the driver.
    """
    headers = sheet_headers(files, sheets)
    summary = headers.agg(
        F.count_if(~F.col("present")).alias("absent"),
        F.min(F.when(~F.col("present"), F.concat_ws(": ", "path", "sheet"))).alias("example"),
        *[F.count_if(F.array_contains("header", c)).alias(c) for c in REQUIRED_SOURCE_COLUMNS],
    ).first()
    if summary["absent"]:
        raise ValueError(f"{summary['absent']} year sheet(s) missing, e.g. {summary['example']}")
    missing = [c for c in REQUIRED_SOURCE_COLUMNS if not summary[c]]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def ingest_workbooks(files: DataFrame, table_path: str, sheets=YEAR_SHEETS) -> LoadReport:
    """Load the year sheets of every workbook of a listing into the stored table.

    A workbook without one of the year sheets fails the job, as does a
    required name absent from all sheets.  A line present in both sheets is
    loaded twice and stored once.
    """
    books = workbook_files(files)
    _require_year_sheets(books, sheets)
    lines = sheet_lines(books, sheets).select(*RAW_COLUMNS)
    return load_lines(lines, table_path, cut_seconds=False)


def preferred_lines(files: DataFrame, sheets=YEAR_SHEETS) -> tuple[DataFrame, DataFrame]:
    """Raw lines of one source per delivered name, with ``path``, and the CSV header check.

    The CSV file of a name is read when it exists, else its workbook's year
    sheets.  Fails when the listing holds no file, or when a chosen workbook
    lacks a year sheet or the united sheets lack a required column.
    """
    if files.select("path").limit(1).count() == 0:
        raise FileNotFoundError("no delivered source file")
    picked = chosen_files(files)
    csv_part, check = accepted_csv_lines(csv_files(picked))
    books = workbook_files(picked)
    if books.select("path").limit(1).count():
        _require_year_sheets(books, sheets)
    book_part = sheet_lines(books, sheets)
    united = csv_part.select("path", *RAW_COLUMNS).unionByName(book_part.select("path", *RAW_COLUMNS))
    return united, check


def load_raw(spark: SparkSession, location: str, sheets=YEAR_SHEETS) -> DataFrame:
    """Raw lines delivered under ``location`` (a file or a folder), eight text columns.

    One source per delivered name, the CSV file first (see
    ``preferred_lines``).  A location that does not exist, or holds no file,
    raises ``FileNotFoundError``, whatever the file system.
    """
    try:
        files = list_files(spark, location)
        lines, _ = preferred_lines(files, sheets)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(location) from exc
        raise
    return lines.select(*RAW_COLUMNS)


def ingest_preferred_sources(files: DataFrame, table_path: str, sheets=YEAR_SHEETS) -> tuple[LoadReport, DataFrame]:
    """Load one source per delivered name: its CSV file, else its workbook.

    Returns the load report and, per listed file, ``path``, ``chosen`` and
    ``rows_loaded`` (raw lines it contributed; 0 when not read or refused).
    Fails when the listing holds no file.
    """
    united, check = preferred_lines(files, sheets)
    # The decoded lines feed both the load and the per-file counts: decode once.
    united = materialize(united)
    rejected = check.where(~F.col("accepted")).select("path", "missing_columns")
    report = load_lines(united.select(*RAW_COLUMNS), table_path, rejected)
    per_file = united.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    summary = (
        preferred_sources(files)
        .join(per_file, "path", "left")
        .select("path", "chosen", F.coalesce("_n", F.lit(0)).cast("long").alias("rows_loaded"))
    )
    return report, summary


def file_reconciliation(files: DataFrame, encoding: str = CSV_ENCODING) -> DataFrame:
    """Per CSV file: accepted, records held, records passing and failing the five rules.

    Repeats are charged to no file, since their collapse spans files.
    """
    csvs = csv_files(files)
    check = csv_header_check(csvs, encoding).select("path", "accepted")
    lines = csv_lines(csvs, encoding)
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("rows_loaded"),
        F.count_if(rejection_reason(lines).isNotNull()).cast("long").alias("_failed"),
    )
    joined = check.join(per_file, "path", "left")
    loaded = F.coalesce("rows_loaded", F.lit(0)).cast("long")
    failed = F.when(F.col("accepted"), F.coalesce("_failed", F.lit(0))).otherwise(0).cast("long")
    return joined.select(
        "path",
        "accepted",
        loaded.alias("rows_loaded"),
        F.when(F.col("accepted"), loaded - failed).otherwise(0).cast("long").alias("rows_passed"),
        failed.alias("rows_failed"),
    )


def workbook_reconciliation(files: DataFrame, sheets=YEAR_SHEETS) -> DataFrame:
    """Per (workbook, year sheet): present, rows held, rows passing and failing the five rules."""
    books = workbook_files(files)
    headers = sheet_headers(books, sheets).select("path", "sheet", "present")
    lines = sheet_lines(books, sheets)
    per_sheet = lines.groupBy("path", "sheet").agg(
        F.count(F.lit(1)).cast("long").alias("rows_loaded"),
        F.count_if(rejection_reason(lines).isNotNull()).cast("long").alias("rows_failed"),
    )
    joined = headers.join(per_sheet, ["path", "sheet"], "left")
    loaded = F.coalesce("rows_loaded", F.lit(0)).cast("long")
    failed = F.coalesce("rows_failed", F.lit(0)).cast("long")
    return joined.select(
        "path", "sheet", "present", loaded.alias("rows_loaded"), (loaded - failed).alias("rows_passed"),
        failed.alias("rows_failed"),
    )


def validate_source_schema(files: DataFrame, encoding: str = CSV_ENCODING, sheets=YEAR_SHEETS) -> DataFrame:
    """Per delivered CSV file or workbook: missing year sheets, missing required names, valid."""
    csv_check = csv_header_check(csv_files(files), encoding).select(
        "path",
        F.array().cast("array<string>").alias("missing_sheets"),
        "missing_columns",
        F.col("accepted").alias("valid"),
    )
    book_check = workbook_check(workbook_files(files), sheets)
    return csv_check.unionByName(book_check)
