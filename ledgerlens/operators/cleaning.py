"""Cleaning rules for raw invoice lines, and the reports built on them.

One ordered rule list drives everything here: the cleaner keeps rows that pass
all rules, the funnel charges each rejected row to the first rule it fails,
the quarantine lists rejected rows with that rule, and the reconciliation
counts what was loaded, kept and removed.

Rules never raise: they only test text.  Normalisation (integer parts, price
rounding, date parsing) runs in a projection above the filters, so a bad date
on a rejected row is harmless while a bad date on a kept row fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerlens.functions.columns import RAW_COLUMNS, SALES_COLUMNS
from ledgerlens.functions.expressions import (
    CANCELLATION_PREFIX,
    PRODUCT_CODE_PATTERN,
    as_number,
    integer_part,
    line_revenue,
    parse_timestamp,
    round_price,
)

# The five cleaning rules, in the order they are applied.
STAGES = ("missing_key", "cancelled", "non_product", "non_positive", "missing_customer")
# The stored columns without LineRevenue, which follows from Quantity and Price.
TYPED_COLUMNS = SALES_COLUMNS[:-1]
# The sixth funnel stage: kept rows that repeat another kept row after normalisation.
DUPLICATE_STAGE = "duplicate"


def _text(df: DataFrame, name: str) -> Column:
    """A raw column as text, whatever type the source delivered it in."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        return c
    return c.cast("string")


def rule_failures(df: DataFrame) -> list[tuple[str, Column]]:
    """(stage, predicate) pairs; a predicate is true when the row fails that rule.

    ``df`` carries the raw columns of ``RAW_COLUMNS``.  Null and NaN quantities
    or prices fail the positivity rule because they do not read as a decimal.
    """
    invoice = _text(df, "Invoice")
    code = _text(df, "StockCode")
    qty = as_number(_text(df, "Quantity"))
    price = as_number(_text(df, "Price"))
    return [
        ("missing_key", invoice.isNull() | code.isNull()),
        ("cancelled", invoice.startswith(CANCELLATION_PREFIX)),
        ("non_product", ~code.rlike(PRODUCT_CODE_PATTERN)),
        ("non_positive", ~F.coalesce((qty > 0) & (price > 0), F.lit(False))),
        ("missing_customer", _text(df, "Customer_ID").isNull()),
    ]


def rejection_reason(df: DataFrame) -> Column:
    """Name of the first rule a row fails, or null for a row that passes all."""
    expr = None
    for stage, fails in rule_failures(df):
        expr = F.when(fails, F.lit(stage)) if expr is None else expr.when(fails, F.lit(stage))
    return expr.otherwise(F.lit(None).cast("string"))


def passes_all_rules(df: DataFrame) -> Column:
    """Conjunction of the five rules.  Plain predicates, so null tests reach the scan."""
    invoice = _text(df, "Invoice")
    code = _text(df, "StockCode")
    return (
        invoice.isNotNull()
        & code.isNotNull()
        & ~invoice.startswith(CANCELLATION_PREFIX)
        & code.rlike(PRODUCT_CODE_PATTERN)
        & (as_number(_text(df, "Quantity")) > 0)
        & (as_number(_text(df, "Price")) > 0)
        & _text(df, "Customer_ID").isNotNull()
    )


def typed_columns(df: DataFrame, date_format: str | None = None) -> list[Column]:
    """The eight typed columns of a kept row, without ``LineRevenue``.

    ``LineRevenue`` is exactly ``Quantity`` x ``Price``, so rows equal in
    these eight are equal in all nine: repeats are found on these, and the
    revenue is computed afterwards for the rows that remain.
    """
    return normalized_columns(df, date_format)[:-1]


def with_line_revenue(df: DataFrame) -> DataFrame:
    """Append ``LineRevenue`` to typed rows, giving the nine stored columns in order."""
    return df.select(*TYPED_COLUMNS, line_revenue(F.col("Quantity"), F.col("Price")).alias("LineRevenue"))


def normalized_columns(df: DataFrame, date_format: str | None = None) -> list[Column]:
    """The nine typed output columns for rows that passed the rules.

    Date text is ``yyyy-MM-dd HH:mm:ss[.ffffff]`` unless ``date_format`` names
    another layout (see ``parse_timestamp``).
    """
    qty = integer_part(_text(df, "Quantity"))
    price = round_price(_text(df, "Price"))
    date_type = df.schema["InvoiceDate"].dataType.typeName()
    if date_type in ("timestamp", "timestamp_ntz"):
        date = F.col("InvoiceDate").cast("timestamp_ntz")
    else:
        date = parse_timestamp(_text(df, "InvoiceDate"), date_format)
    return [
        _text(df, "Invoice").alias("Invoice"),
        _text(df, "StockCode").alias("StockCode"),
        _text(df, "Description").alias("Description"),
        qty.alias("Quantity"),
        date.alias("InvoiceDate"),
        price.alias("Price"),
        integer_part(_text(df, "Customer_ID")).alias("CustomerID"),
        _text(df, "Country").alias("Country"),
        line_revenue(qty, price).alias("LineRevenue"),
    ]


def validate_columns(df: DataFrame, required=RAW_COLUMNS) -> DataFrame:
    """Fail with one error naming every required column the frame lacks.

    Names are compared with exact case; Spark's own resolver ignores case.
    """
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def kept_lines(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Rows passing every rule, normalised, repeats not yet collapsed."""
    validate_columns(raw)
    return raw.where(passes_all_rules(raw)).select(*normalized_columns(raw, date_format))


def clean_lines(raw: DataFrame, date_format: str | None = None) -> DataFrame:
    """Typed, filtered, de-duplicated sales lines with a line revenue.

    Rows equal in all nine output columns collapse to one.  Repeats are found
    on the eight typed columns, since the revenue follows from them.
    """
    validate_columns(raw)
    typed = raw.where(passes_all_rules(raw)).select(*typed_columns(raw, date_format))
    return with_line_revenue(_equal_together(typed).dropDuplicates(list(TYPED_COLUMNS)))


def _equal_together(typed: DataFrame) -> DataFrame:
    """Typed rows, placed so that equal ones share a partition.

    Few lines repeat.  Folding them before they are moved would hold nearly
    every line that a task reads in memory, however large its file is.
    """
    return typed.repartition(*TYPED_COLUMNS)


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reason``, the first rule each fails (null when kept)."""
    validate_columns(raw)
    return raw.withColumn("reason", rejection_reason(raw))


def _counted_groups(raw: DataFrame) -> DataFrame:
    """Kept lines without repeats, as ``copies`` of each."""
    typed = raw.where(passes_all_rules(raw)).select(*typed_columns(raw))
    return _equal_together(typed).groupBy(*TYPED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows removed per stage, in rule order; always six rows.

    Each rejected row counts for the first rule it fails; the duplicate stage
    is kept rows minus distinct kept rows.
    """
    reason = F.col("reason")
    sums = [F.count_if(F.coalesce(reason == s, F.lit(False))).cast("long").alias(s) for s in STAGES]
    dup = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long")
    totals = with_reason(raw).agg(*sums).crossJoin(_counted_groups(raw).agg(dup.alias(DUPLICATE_STAGE)))
    stages = list(STAGES) + [DUPLICATE_STAGE]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("StageOrder"),
                F.lit(s).alias("Stage"),
                F.col(s).alias("RowsRemoved"),
            )
            for i, s in enumerate(stages)
        ]
    )
    return totals.select(F.inline(rows))


def row_reconciliation(raw: DataFrame) -> DataFrame:
    """One row: lines loaded, kept after cleaning, and removed."""
    validate_columns(raw)
    loaded = raw.agg(F.count(F.lit(1)).alias("RowsLoaded"))
    kept = _counted_groups(raw).agg(F.count(F.lit(1)).alias("RowsKept"))
    return loaded.crossJoin(kept).select(
        "RowsLoaded", "RowsKept", (F.col("RowsLoaded") - F.col("RowsKept")).alias("RowsRemoved")
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw rows failing a rule, unchanged as text, with the first failed rule.

    Rows removed only as repeats are not rejected, so they are not listed.
    """
    tagged = with_reason(raw)
    return tagged.where(F.col("reason").isNotNull()).select(
        *[_text(tagged, c).alias(c) for c in RAW_COLUMNS], "reason"
    )


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Kept lines that occurred more than once, with the number of copies merged."""
    validate_columns(raw)
    groups = _counted_groups(raw).where(F.col("copies") >= 2)
    return groups.select(*TYPED_COLUMNS, line_revenue(F.col("Quantity"), F.col("Price")).alias("LineRevenue"), "copies")
