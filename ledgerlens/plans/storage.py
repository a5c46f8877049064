"""The stored sales table: replacement, lookup layout, scans and lookups.

The stored table is a Parquet dataset at a path the caller names.  Loads
replace it entirely, but only once the new rows are complete: the new rows are
first written to a staging folder this module creates beside the table, and
only then copied over the table with Spark's overwrite.  A failing load (for
example an unparseable date on a kept row) therefore leaves the previous table
untouched.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens.functions.columns import SALES_COLUMNS, SALES_SCHEMA
from ledgerlens.functions.expressions import month_text

# Column the lookup layout adds for partition pruning by month; never returned.
MONTH_COLUMN = "InvoiceMonth"
# Rows per written file of the lookup layout, so files stay a few hundred MB
# however few partitions the write uses.
MAX_ROWS_PER_FILE = 4_000_000
LAYOUT_SCHEMA = StructType(list(SALES_SCHEMA.fields) + [StructField(MONTH_COLUMN, StringType(), True)])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints there, so what they write
    survives the loss of an executor.  A local session that names none gets a
    fresh scratch folder, set on the session so the whole run shares it; a
    cluster session that names none is refused, since a machine-local folder
    is not shared between executors.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor shares")
        value = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(value)
    return value


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run, under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerlens-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage before a frame is read several times.

    A reliable checkpoint into the shared checkpoint folder, so the frame
    survives executor loss and is computed once.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code made itself in the same run."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def replace_table(df: DataFrame, path: str, writer=None) -> None:
    """Replace the Parquet table at ``path`` with ``df``, only after ``df`` is complete.

    ``writer`` turns a frame into a configured ``DataFrameWriter``; by default
    a plain Parquet writer.  All of ``df``'s work runs during the staging
    write, so any failure happens before the old table is touched.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    w = writer(staged) if writer else staged.write
    w.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    # Removed only after the copy succeeded: if the copy fails, the staged rows
    # are the one complete copy of the new table and stay for a retry.
    remove_own(spark, staging)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the stored table, dropping any column the layout added.

    Fails when no load has written the table yet.
    """
    return stored_table(spark, path).select(*SALES_COLUMNS)


def store_lookup_layout(lines: DataFrame, path: str, files_per_month: int | None = None) -> DataFrame:
    """Write the sales table laid out for lookups, replacing it; return it as read back.

    - one folder per invoice month, so a date range prunes whole folders;
    - rows range-partitioned and sorted by (month, StockCode, Invoice), so each
      file covers a narrow code range and Parquet min/max statistics skip the
      rest for a product lookup; Invoice in the sort key splits the hot
      product over several files instead of one task;
    - Parquet bloom filters on Invoice and CustomerID, whose values are
      scattered across files, so point lookups skip files without a match;
      adaptive sizing picks, per file, the smallest filter that holds the
      distinct values it actually has, up to a million.
    """
    spark = lines.sparkSession
    n = files_per_month or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = lines.withColumn(MONTH_COLUMN, month_text(F.col("InvoiceDate")))

    def writer(staged: DataFrame):
        ordered = staged.repartitionByRange(n, MONTH_COLUMN, "StockCode", "Invoice").sortWithinPartitions(
            MONTH_COLUMN, "StockCode", "Invoice"
        )
        return (
            ordered.write.partitionBy(MONTH_COLUMN)
            .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
            .option("parquet.bloom.filter.enabled#Invoice", "true")
            .option("parquet.bloom.filter.enabled#CustomerID", "true")
            .option("parquet.bloom.filter.expected.ndv#Invoice", "1000000")
            .option("parquet.bloom.filter.expected.ndv#CustomerID", "1000000")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
        )

    replace_table(laid.select(*SALES_COLUMNS, MONTH_COLUMN), path, writer)
    return read_table(spark, path)


def stored_table(spark: SparkSession, table) -> DataFrame:
    """The stored table as written, layout column included; ``table`` is a path or a DataFrame.

    Fails when a path was never written.
    """
    if isinstance(table, DataFrame):
        return table
    if not path_exists(spark, table):
        raise FileNotFoundError(f"stored table does not exist: {table}")
    fs, hpath = _fs_path(spark, table)
    laid_out = any(
        str(s.getPath().getName()).startswith(f"{MONTH_COLUMN}=") for s in fs.listStatus(hpath)
    )
    schema = LAYOUT_SCHEMA if laid_out else SALES_SCHEMA
    return spark.read.schema(schema).parquet(table)


def invoice_lookup(spark: SparkSession, table, invoice: str) -> DataFrame:
    """All stored lines of one invoice; exact text match, no numeric comparison."""
    df = stored_table(spark, table)
    return df.where(F.col("Invoice") == F.lit(invoice).cast("string")).select(*SALES_COLUMNS)


def customer_lookup(spark: SparkSession, table, customer: int) -> DataFrame:
    """All stored lines of one customer number."""
    df = stored_table(spark, table)
    return df.where(F.col("CustomerID") == F.lit(customer).cast("long")).select(*SALES_COLUMNS)


def product_lookup(spark: SparkSession, table, code: str) -> DataFrame:
    """All stored lines of one product code; case counts."""
    df = stored_table(spark, table)
    return df.where(F.col("StockCode") == F.lit(code).cast("string")).select(*SALES_COLUMNS)


def date_range_lines(spark: SparkSession, table, start: str, end: str) -> DataFrame:
    """Stored lines with start <= InvoiceDate < end, zoneless.

    On a laid-out table the month folders outside [start, end) are pruned
    before any file is opened.
    """
    df = stored_table(spark, table)
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    cond = (F.col("InvoiceDate") >= lo) & (F.col("InvoiceDate") < hi)
    if MONTH_COLUMN in df.columns:
        cond = cond & (F.col(MONTH_COLUMN) >= F.lit(start[:7])) & (F.col(MONTH_COLUMN) <= F.lit(end[:7]))
    return df.where(cond).select(*SALES_COLUMNS)


def sql_over_table(spark: SparkSession, table, sql: str, name: str = "transactions") -> DataFrame:
    """Run caller SQL (chained CTEs allowed) over the stored table exposed as ``name``.

    The view is session-scoped; Catalyst plans the SQL like any DataFrame,
    so filters and projections in it still reach the Parquet scan.
    """
    stored_table(spark, table).select(*SALES_COLUMNS).createOrReplaceTempView(name)
    return spark.sql(sql)
