"""Listings of delivered files and the choice of one source per delivered name.

A listing has the shape Spark's ``binaryFile`` source gives: ``path``,
``modificationTime``, ``length`` and ``content``.  Everything here is plain
column logic on the listing, so choosing files never opens one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"
WORKBOOK_SUFFIX = ".xlsx"
# CSV file names up to which they are broadcast to pick workbooks without a CSV sibling.
NAME_BROADCAST_LIMIT = 1_000_000


def list_files(spark: SparkSession, location: str, pattern: str | None = None) -> DataFrame:
    """Delivered files under ``location`` as a ``binaryFile`` listing, searched recursively."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(location)


def suffix(path: Column) -> Column:
    """Lower-cased suffix of the file name, with its dot (``.CSV`` -> ``.csv``)."""
    name = F.element_at(F.split(path, "/"), -1)
    ext = F.regexp_extract(name, r"(\.[^./]*)$", 1)
    return F.lower(ext)


def stem(path: Column) -> Column:
    """The path without its suffix: the delivered name shared by a CSV and a workbook."""
    return F.regexp_replace(path, r"\.[^./]*$", "")


def csv_files(files: DataFrame) -> DataFrame:
    """Rows of a listing whose path ends in ``.csv``, any case."""
    return files.where(suffix(F.col("path")) == CSV_SUFFIX)


def workbook_files(files: DataFrame) -> DataFrame:
    """Rows of a listing whose path ends in ``.xlsx``, any case."""
    return files.where(suffix(F.col("path")) == WORKBOOK_SUFFIX)


def preferred_sources(files: DataFrame) -> DataFrame:
    """One row per delivered file: ``path`` and ``chosen``.

    Files are grouped by their path without suffix; per group the CSV file
    is chosen, else the workbook.  Other files are listed as not chosen.
    Only paths take part, so the file contents are never shuffled here.
    """
    kind = suffix(F.col("path"))
    preference = F.when(kind == CSV_SUFFIX, 1).when(kind == WORKBOOK_SUFFIX, 2)
    tagged = files.select("path", stem(F.col("path")).alias("_stem"), preference.alias("_pref"))
    best = F.min("_pref").over(Window.partitionBy("_stem"))
    chosen = F.coalesce(F.col("_pref") == best, F.lit(False))
    return tagged.select("path", chosen.alias("chosen"))


def chosen_files(files: DataFrame) -> DataFrame:
    """The rows of a listing picked by ``preferred_sources``.

    Every CSV file is chosen, so CSV rows pass untouched.  A workbook is
    chosen unless a CSV file shares its name, so only workbooks are checked,
    against the names of the CSV files: paths only, broadcast when counted
    under ``NAME_BROADCAST_LIMIT``.  File contents are never shuffled then.
    """
    csv_names = csv_files(files).select(stem(F.col("path")).alias("_stem")).distinct()
    if csv_names.count() <= NAME_BROADCAST_LIMIT:
        csv_names = F.broadcast(csv_names)
    books = workbook_files(files).withColumn("_stem", stem(F.col("path")))
    unmatched = books.join(csv_names, "_stem", "left_anti").drop("_stem")
    return csv_files(files).unionByName(unmatched)
