"""Continuous cleaning of arriving invoice lines, exactly once, with live reports.

A Structured Streaming query feeds micro-batches of raw lines (or of
delivered files) to ``foreachBatch``.  Each batch:

1. cleans its lines by the same rules as the batch jobs and collapses
   repeats inside the batch;
2. drops lines already stored by earlier batches, so a repeat of an earlier
   line is never stored twice.  Equal lines share an invoice, so only earlier
   lines of invoices that the batch has lines of as well are compared, by a
   128-bit fingerprint of each, and only batches that hold such lines are read;
3. writes, under the batch's own ``batch=<id>`` folder, its invoices' keys, the
   new lines, the new (product, invoice) pairs, per-product increments and the
   batch's funnel counts.

Writes replace the batch's folder, and step 2 reads only earlier batches, so
a batch that Spark replays after a failure rewrites exactly the same rows:
the checkpoint's offset log fixes each batch's input, and the stored result
never holds a line twice.  Reports are aggregates over the batch folders,
computed when read, so they do not depend on where batch boundaries fall;
every ``SNAPSHOT_EVERY`` batches the product totals so far are also written
once, so a read sums one snapshot and the few increments after it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerlens.functions.columns import RAW_COLUMNS, SALES_COLUMNS, SALES_SCHEMA
from ledgerlens.functions.expressions import whole_seconds
from ledgerlens.operators.cleaning import (
    DUPLICATE_STAGE,
    STAGES,
    TYPED_COLUMNS,
    passes_all_rules,
    typed_columns,
    with_line_revenue,
    with_reason,
)
from ledgerlens.sources.delimited import accepted_csv_lines
from ledgerlens.sources.files import csv_files

BATCH_COLUMN = "batch"
# Every this many batches, a batch also writes the product totals so far, so that
# reading the totals never has to sum the increments of every batch since the start.
SNAPSHOT_EVERY = 20
# The two 64-bit halves of a line's fingerprint.
FINGERPRINT = ("_print_a", "_print_b")
# A 64-bit hash that stands for an invoice number.
INVOICE_KEY = "_invoice"
_FUNNEL_STAGES = list(STAGES) + [DUPLICATE_STAGE]


@dataclass(frozen=True)
class StreamTables:
    """Folders of one continuous load, all under ``root``."""

    root: str

    @property
    def invoices(self) -> str:
        return f"{self.root}/invoices"

    @property
    def lines(self) -> str:
        return f"{self.root}/lines"

    @property
    def pairs(self) -> str:
        return f"{self.root}/pairs"

    @property
    def products(self) -> str:
        return f"{self.root}/products"

    @property
    def product_snapshots(self) -> str:
        return f"{self.root}/product_snapshots"

    @property
    def funnel(self) -> str:
        return f"{self.root}/funnel"

    @property
    def rejected_files(self) -> str:
        return f"{self.root}/rejected_files"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _earlier(spark: SparkSession, path: str, batches: Column | None, schema) -> DataFrame | None:
    """Rows of the given earlier batches; the folders of others, later ones left by a crash too, are not read."""
    if batches is None or not _exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(batches).drop(BATCH_COLUMN)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _fingerprint() -> list[Column]:
    """Two independent 64-bit hashes of the typed columns, from which the revenue follows.

    Together they tell lines apart: among a billion different lines, any two
    share both with a probability of about 1e-21.  A hash skips nulls, so
    which columns are null is hashed as well.
    """
    nulls = [F.col(c).isNull() for c in TYPED_COLUMNS]
    first = F.xxhash64(*nulls, *TYPED_COLUMNS)
    second = F.xxhash64(F.lit("second"), *reversed(TYPED_COLUMNS), *nulls)
    return [first.alias(FINGERPRINT[0]), second.alias(FINGERPRINT[1])]


def _invoice_key() -> Column:
    return F.xxhash64(F.col("Invoice").cast("string")).alias(INVOICE_KEY)


def _record_invoices(raw: DataFrame, batch_id: int, tables: StreamTables) -> dict[str, int]:
    """Write the keys of the invoices that the batch keeps lines of, and count its lines in the same pass.

    Returns the lines per first failed rule, and the kept ones as ``kept``.
    Rejected lines are never compared, so their invoices get no key.
    """
    kept = F.col("reason").isNull()
    lines = with_reason(raw).select("reason", F.when(kept, _invoice_key()).alias(INVOICE_KEY))
    groups = lines.groupBy("reason", INVOICE_KEY).agg(F.count(F.lit(1)).alias("n"))
    counted = Observation(f"rules-{batch_id}")
    sums = [F.sum(F.when(F.col("reason") == s, F.col("n"))).alias(s) for s in STAGES]
    groups = groups.observe(counted, F.sum(F.when(kept, F.col("n"))).alias("kept"), *sums)
    _write_batch(groups.where(kept).select(INVOICE_KEY), tables.invoices, batch_id)
    counts = counted.get
    return {name: int(counts.get(name) or 0) for name in ("kept", *STAGES)}


def _returning_invoices(spark: SparkSession, batch_id: int, tables: StreamTables) -> DataFrame | None:
    """Keys of the batch's invoices that earlier batches kept lines of, with those batches; none in the first batch.

    An invoice's lines mostly arrive together, so these are few however much is stored.
    """
    if batch_id > 0 and not _exists(spark, f"{tables.invoices}/{BATCH_COLUMN}={batch_id - 1}/_SUCCESS"):
        # Lines stored before such keys were kept: take theirs, once.
        lines = _earlier(spark, tables.lines, F.col(BATCH_COLUMN) < batch_id, _LINES_SCHEMA)
        if lines is not None:
            _write_batch(lines.select(_invoice_key()).distinct(), tables.invoices, batch_id - 1)
    if batch_id == 0:
        return None
    stored = spark.read.schema(_INVOICE_SCHEMA).parquet(tables.invoices)
    keys = stored.where(F.col(BATCH_COLUMN) == batch_id).select(INVOICE_KEY)
    return stored.where(F.col(BATCH_COLUMN) < batch_id).join(keys, INVOICE_KEY, "left_semi")


def _holding(returning: DataFrame, batch_id: int, tables: StreamTables) -> Column | None:
    """Which earlier batches hold lines of the ``returning`` invoices; none if there are no such lines.

    The driver gets one number per batch at most.
    """
    found = [r[BATCH_COLUMN] for r in returning.select(BATCH_COLUMN).distinct().collect()]
    if not found:
        return None
    if not _exists(returning.sparkSession, f"{tables.invoices}/{BATCH_COLUMN}=0"):
        # The first keys were taken from the lines of several batches, so they don't tell which.
        return F.col(BATCH_COLUMN) < batch_id
    return F.col(BATCH_COLUMN).isin(found)


def _of_invoices(rows: DataFrame | None, keys: DataFrame | None) -> DataFrame | None:
    """The rows whose invoice is among ``keys``."""
    if rows is None or keys is None:
        return None
    return rows.withColumn(INVOICE_KEY, _invoice_key()).join(keys, INVOICE_KEY, "left_semi").drop(INVOICE_KEY)


def _new_lines(raw: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Cleaned lines of a batch, each once, without those among the ``earlier`` ones.

    Lines are placed by fingerprint once, which serves both comparisons.
    """
    typed = raw.where(passes_all_rules(raw)).select(*typed_columns(raw))
    lines = typed.select("*", *_fingerprint()).repartition(*FINGERPRINT)
    if earlier is not None:
        lines = lines.join(earlier.select(*_fingerprint()), list(FINGERPRINT), "left_anti")
    return with_line_revenue(lines.dropDuplicates([*FINGERPRINT, *TYPED_COLUMNS]))


def _product_sums(lines: DataFrame) -> DataFrame:
    """Description, units and revenue per product.

    Summed per description first: a greatest text can't be kept in a hash
    table, so taking it directly would sort every line.
    """
    texts = lines.groupBy("StockCode", "Description").agg(
        F.sum("Quantity").alias("units"), F.sum("LineRevenue").cast("decimal(38,4)").alias("revenue")
    )
    return texts.groupBy("StockCode").agg(
        F.max("Description").alias("ProductDescription"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )


_INVOICE_SCHEMA = f"{INVOICE_KEY} long, {BATCH_COLUMN} long"
_PAIR_SCHEMA = "StockCode string, Invoice string, batch long"
_LINES_SCHEMA = StructType(list(SALES_SCHEMA.fields) + [StructField(BATCH_COLUMN, LongType(), True)])


def process_batch(raw: DataFrame, batch_id: int, tables: StreamTables) -> None:
    """Clean one micro-batch of raw lines and record its new lines, pairs, increments and funnel."""
    spark = raw.sparkSession
    raw = raw.select(*RAW_COLUMNS)
    counts = _record_invoices(raw, batch_id, tables)

    returning = _returning_invoices(spark, batch_id, tables)
    holding = None
    if returning is not None:
        # Looked at first, so that joins with them are planned for their real size.
        returning = returning.persist()
        holding = _holding(returning, batch_id, tables)
    earlier_lines = _of_invoices(_earlier(spark, tables.lines, holding, _LINES_SCHEMA), returning)
    written = Observation(f"lines-{batch_id}")
    new_lines = _new_lines(raw, earlier_lines).observe(written, F.count(F.lit(1)).alias("n"))
    _write_batch(new_lines, tables.lines, batch_id)
    stored = spark.read.schema(SALES_SCHEMA).parquet(f"{tables.lines}/{BATCH_COLUMN}={batch_id}")

    new_pairs = stored.select("Invoice", "StockCode").distinct()
    earlier_pairs = _of_invoices(_earlier(spark, tables.pairs, holding, _PAIR_SCHEMA), returning)
    if earlier_pairs is not None:
        new_pairs = new_pairs.join(earlier_pairs, ["Invoice", "StockCode"], "left_anti")
    _write_batch(new_pairs.select("StockCode", "Invoice"), tables.pairs, batch_id)
    if returning is not None:
        returning.unpersist()
    pairs = spark.read.schema(_PAIR_SCHEMA).parquet(f"{tables.pairs}/{BATCH_COLUMN}={batch_id}")

    orders = pairs.groupBy("StockCode").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    increments = _product_sums(stored).join(orders, "StockCode", "full_outer").select(
        "StockCode",
        "ProductDescription",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )
    _write_batch(increments, tables.products, batch_id)
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        _write_product_snapshot(spark, tables, batch_id)

    new_count = int(written.get.get("n", 0))
    rows = [(i + 1, s, counts[s]) for i, s in enumerate(STAGES)]
    rows.append((len(STAGES) + 1, DUPLICATE_STAGE, counts["kept"] - new_count))
    funnel = spark.createDataFrame(rows, "StageOrder long, Stage string, RowsRemoved long")
    _write_batch(funnel.coalesce(1), tables.funnel, batch_id)


def process_file_batch(files: DataFrame, batch_id: int, tables: StreamTables) -> None:
    """Decode one micro-batch of delivered files, record refused CSV files, then clean their lines."""
    lines, check = accepted_csv_lines(csv_files(files))
    _write_batch(check.where(~F.col("accepted")).select("path", "missing_columns"), tables.rejected_files, batch_id)
    # Lines are read twice, and decoding a file costs far more than keeping its lines.
    lines = lines.select(*RAW_COLUMNS).persist()
    try:
        process_batch(lines, batch_id, tables)
    finally:
        lines.unpersist()


def start_cleaning(raw_stream: DataFrame, tables: StreamTables, trigger: dict | None = None) -> StreamingQuery:
    """Start cleaning a stream of raw lines into ``tables``; progress is kept in its checkpoint."""
    writer = raw_stream.writeStream.foreachBatch(lambda df, i: process_batch(df, i, tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_file_ingest(file_stream: DataFrame, tables: StreamTables, trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of delivered files (a ``binaryFile``-shaped listing) into ``tables``."""
    writer = file_stream.writeStream.foreachBatch(lambda df, i: process_file_batch(df, i, tables)).option(
        "checkpointLocation", tables.checkpoint
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def stored_lines(spark: SparkSession, tables: StreamTables, cut_to_seconds: bool = False) -> DataFrame:
    """Every line stored so far, nine columns; dates cut to whole seconds when asked."""
    if not _exists(spark, tables.lines):
        return spark.createDataFrame([], SALES_SCHEMA)
    lines = spark.read.schema(_LINES_SCHEMA).parquet(tables.lines).select(*SALES_COLUMNS)
    if cut_to_seconds:
        lines = lines.withColumn("InvoiceDate", whole_seconds(F.col("InvoiceDate")))
    return lines


def _latest_snapshot(spark: SparkSession, tables: StreamTables, before: int | None = None) -> int | None:
    """Batch id of the newest complete product snapshot (optionally older than ``before``)."""
    if not _exists(spark, tables.product_snapshots):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(tables.product_snapshots)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(root):
        name = str(status.getPath().getName())
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto = int(name[len("upto="):])
            if before is None or upto < before:
                done.append(upto)
    return max(done) if done else None


def _product_rows(spark: SparkSession, tables: StreamTables, upto: int | None = None) -> DataFrame:
    """Increment-shaped rows whose sums are the product totals (up to batch ``upto``).

    The newest complete snapshot stands for every batch it covers; only the
    increments of later batches are read beside it.
    """
    base = _latest_snapshot(spark, tables, before=upto)
    increments = spark.read.parquet(tables.products)
    if upto is not None:
        increments = increments.where(F.col(BATCH_COLUMN) <= upto)
    if base is None:
        return increments.drop(BATCH_COLUMN)
    snapshot = spark.read.parquet(f"{tables.product_snapshots}/upto={base}")
    later = increments.where(F.col(BATCH_COLUMN) > base).drop(BATCH_COLUMN)
    return snapshot.unionByName(later)


def _sum_products(rows: DataFrame) -> DataFrame:
    return rows.groupBy("StockCode").agg(
        F.max("ProductDescription").alias("ProductDescription"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
    )


def _write_product_snapshot(spark: SparkSession, tables: StreamTables, batch_id: int) -> None:
    """Totals through ``batch_id``, from the previous snapshot and later increments.

    The inputs are fixed once the batch's increments are written, so a
    replayed batch rewrites the same snapshot; readers take only snapshots
    whose write completed.
    """
    totals = _sum_products(_product_rows(spark, tables, upto=batch_id))
    totals.write.mode("overwrite").parquet(f"{tables.product_snapshots}/upto={batch_id}")


def product_totals(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Current per-product description, units, revenue and distinct orders."""
    increments = _product_rows(spark, tables)
    return increments.groupBy("StockCode").agg(
        F.max("ProductDescription").alias("ProductDescription"),
        F.sum("units").cast("long").alias("TotalUnitsSold"),
        F.sum("revenue").cast("decimal(38,4)").alias("TotalRevenue"),
        F.sum("orders").cast("long").alias("NumberOfOrders"),
    )


def funnel_totals(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Current funnel: rows removed per stage, summed over the batches so far; six rows."""
    stages = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(_FUNNEL_STAGES)], "StageOrder long, Stage string"
    )
    if not _exists(spark, tables.funnel):
        return stages.withColumn("RowsRemoved", F.lit(0).cast("long"))
    sums = spark.read.parquet(tables.funnel).groupBy("StageOrder").agg(F.sum("RowsRemoved").alias("_n"))
    return stages.join(sums, "StageOrder", "left").select(
        "StageOrder", "Stage", F.coalesce("_n", F.lit(0)).cast("long").alias("RowsRemoved")
    )


def rejected_file_list(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """CSV files refused so far, with the required names each lacks."""
    if not _exists(spark, tables.rejected_files):
        return spark.createDataFrame([], "path string, missing_columns array<string>")
    return spark.read.parquet(tables.rejected_files).drop(BATCH_COLUMN)
