"""Reading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw delivery as a table: one row per invoice line, every field text.
RAW_LINES = "invoice_lines"
# The stored, typed sales table.
SALES_LINES = "ledger_lines"
# Delivered files: path, modification time, length and raw bytes.
SOURCE_FILES = "source_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, RAW_LINES)


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, SALES_LINES)


def source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, SOURCE_FILES)
