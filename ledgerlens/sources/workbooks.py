"""Spreadsheet (.xlsx) deliveries held as file bytes: sheet decoding on executors.

Spark has no workbook source, so each task decodes the workbooks of its
batch with ``zipfile`` and a streaming XML parse, and hands the cells back as
Arrow batches of text.  Only the named year sheets are read.  A workbook is
a zip archive and cannot be split, so the unit of parallelism is the file;
deliveries are many workbooks of bounded size.

Cell values become text the way a delivered CSV would show them: whole
numbers without a trailing ``.0``, other numbers in their shortest decimal
form, date-formatted serials as ``yyyy-MM-dd HH:mm:ss`` (rounded to the
second) in the workbook's own date system (1900 or 1904), strings as they
are, and empty or absent cells as null.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ledgerlens.functions.columns import RAW_COLUMNS, REQUIRED_SOURCE_COLUMNS, YEAR_SHEETS
from ledgerlens.sources.delimited import missing_columns
from ledgerlens.functions.shipping import ship_by_value

ship_by_value(__name__)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date or time (ECMA-376 part 1, 18.8.30).
_BUILTIN_DATE_FORMATS = frozenset(list(range(14, 23)) + list(range(27, 37)) + list(range(45, 48)) + list(range(50, 59)))

# Day zero of the two workbook date systems.  The 1900 system counts the
# non-existent 1900-02-29, so its serials from 61 on are one day late.
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)

SHEET_HEADER_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("sheet", StringType(), False),
        StructField("present", BooleanType(), False),
        StructField("header", ArrayType(StringType()), True),
    ]
)

SHEET_LINE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("sheet", StringType(), False),
        StructField("record", LongType(), False),
    ]
    + [StructField(c, StringType(), True) for c in RAW_COLUMNS]
)

_BATCH_ROWS = 8192
_CELL_REF = re.compile(r"([A-Z]+)")


class _Workbook:
    """Just enough of an .xlsx package to read named sheets as rows of text."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find(f"{_MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
        self.sheets = {}
        for s in wb.iter(f"{_MAIN}sheet"):
            target = targets.get(s.get(f"{_REL}id"), "")
            target = target.lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            self.sheets[s.get("name")] = part
        self.strings = self._shared_strings() if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else frozenset()

    def _shared_strings(self):
        out = []
        for _, el in ET.iterparse(self.zip.open("xl/sharedStrings.xml")):
            if el.tag == f"{_MAIN}si":
                out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
                el.clear()
        return out

    def _date_styles(self):
        root = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts.iter(f"{_MAIN}numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        xfs = root.find(f"{_MAIN}cellXfs")
        dates = set()
        if xfs is not None:
            for i, xf in enumerate(xfs.iter(f"{_MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    dates.add(i)
        return frozenset(dates)

    def rows(self, sheet: str):
        """Rows of a sheet as lists of text (None for empty cells), rows without cells skipped."""
        part = self.sheets[sheet]
        for _, el in ET.iterparse(self.zip.open(part)):
            if el.tag != f"{_MAIN}row":
                continue
            cells, at = {}, -1
            for c in el.iter(f"{_MAIN}c"):
                # A cell without a reference follows the one before it, empty or not.
                at = _column_index(c.get("r"), at + 1)
                value = self._cell_text(c)
                if value is not None:
                    cells[at] = value
            el.clear()
            if cells:
                width = max(cells) + 1
                yield [cells.get(i) for i in range(width)]

    def _cell_text(self, c):
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return None if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t")) or None
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.strings[int(raw)]
        if kind in ("str", "e"):
            return raw
        if kind == "b":
            return "True" if raw.strip() == "1" else "False"
        if kind == "d":
            return _iso_text(raw)
        number = float(raw)
        style = c.get("s")
        if style is not None and int(style) in self.date_styles:
            return _serial_text(number, self.date1904)
        if number.is_integer() and abs(number) < 1e16:
            return str(int(number))
        return repr(number)


def _is_date_format(code: str) -> bool:
    """True when a number format shows a date or time (ignoring quoted text and colours)."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in plain for ch in "dmyhs")


def _column_index(ref, fallback):
    if not ref:
        return fallback
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _iso_text(value: str) -> str:
    """An ISO 8601 date cell as ``yyyy-MM-dd HH:mm:ss``, rounded to the second."""
    moment = dt.datetime.fromisoformat(value.strip()).replace(tzinfo=None) + dt.timedelta(microseconds=500_000)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def _serial_text(serial: float, date1904: bool) -> str:
    seconds = round(serial * 86400)
    epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
    if not date1904 and serial < 61:
        seconds += 86400
    return (epoch + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _header_batches(batches, sheets):
    for batch in batches:
        out = {"path": [], "sheet": [], "present": [], "header": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = _Workbook(content)
            for sheet in sheets:
                present = sheet in book.sheets
                header = None
                if present:
                    first = next(book.rows(sheet), None)
                    header = [h for h in (first or []) if h is not None]
                out["path"].append(path)
                out["sheet"].append(sheet)
                out["present"].append(present)
                out["header"].append(header)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out["path"], pa.string()),
                pa.array(out["sheet"], pa.string()),
                pa.array(out["present"], pa.bool_()),
                pa.array(out["header"], pa.list_(pa.string())),
            ],
            names=list(out),
        )


def _line_batches(batches, sheets, source_names):
    names = ["path", "sheet", "record"] + list(RAW_COLUMNS)

    def flush(buf):
        arrays = [pa.array(col, pa.int64() if i == 2 else pa.string()) for i, col in enumerate(buf)]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            book = _Workbook(content)
            for sheet in sheets:
                if sheet not in book.sheets:
                    continue
                rows = book.rows(sheet)
                header = next(rows, None) or []
                where = {}
                for i, name in enumerate(header):
                    if name is not None:
                        where.setdefault(name, i)
                picks = [where.get(n) for n in source_names]
                buf = [[] for _ in names]
                n = 0
                for row in rows:
                    n += 1
                    buf[0].append(path)
                    buf[1].append(sheet)
                    buf[2].append(n)
                    width = len(row)
                    for j, pos in enumerate(picks):
                        buf[j + 3].append(row[pos] if pos is not None and pos < width else None)
                    if len(buf[0]) >= _BATCH_ROWS:
                        yield flush(buf)
                        buf = [[] for _ in names]
                if buf[0]:
                    yield flush(buf)


def sheet_headers(files: DataFrame, sheets=YEAR_SHEETS) -> DataFrame:
    """Per (workbook, sheet name): ``present`` and the ``header`` row's names."""
    sheets = tuple(sheets)
    return files.select("path", "content").mapInArrow(lambda it: _header_batches(it, sheets), SHEET_HEADER_SCHEMA)


def sheet_lines(files: DataFrame, sheets=YEAR_SHEETS) -> DataFrame:
    """Every data row of the named sheets: ``path``, ``sheet``, ``record`` and the eight raw columns.

    Columns are matched by header name, so sheets unite by name; a name
    absent from a sheet gives null for its rows.
    """
    sheets = tuple(sheets)
    return files.select("path", "content").mapInArrow(
        lambda it: _line_batches(it, sheets, REQUIRED_SOURCE_COLUMNS), SHEET_LINE_SCHEMA
    )


def workbook_check(files: DataFrame, sheets=YEAR_SHEETS) -> DataFrame:
    """Per workbook: missing year sheets, required names missing from the union of their headers, valid."""
    headers = sheet_headers(files, sheets)
    per_book = headers.groupBy("path").agg(
        F.array_sort(F.collect_list(F.when(~F.col("present"), F.col("sheet")))).alias("missing_sheets"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("header", F.array().cast("array<string>"))))).alias(
            "_names"
        ),
    )
    missing = missing_columns(F.col("_names"), REQUIRED_SOURCE_COLUMNS)
    return per_book.select(
        "path",
        "missing_sheets",
        missing.alias("missing_columns"),
        ((F.size("missing_sheets") == 0) & (F.size(missing) == 0)).alias("valid"),
    )
