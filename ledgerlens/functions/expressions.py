"""Scalar column expressions used by the cleaning rules and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.columns import PRICE_TYPE, REVENUE_TYPE

# Product codes: 5 or 6 ASCII digits, then at most one uppercase ASCII letter.
# \z anchors at the very end, so a trailing newline or space fails too.
PRODUCT_CODE_PATTERN = r"^[0-9]{5,6}[A-Z]?\z"

# Invoices whose number starts with this uppercase letter are cancellations.
CANCELLATION_PREFIX = "C"

# Zoneless timestamps as delivered: seconds, then an optional fraction.
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Wide enough to hold any delivered quantity, price or customer number unrounded.
WIDE_DECIMAL = "decimal(38,18)"


def as_number(c: Column) -> Column:
    """Text read as an exact decimal; null when missing, NaN or not a number."""
    return c.try_cast(WIDE_DECIMAL)


def integer_part(c: Column) -> Column:
    """Integer part of numeric text, truncated toward zero (2.7 -> 2, 12117.0 -> 12117)."""
    return as_number(c).cast("long")


def round_price(c: Column) -> Column:
    """Numeric text rounded to 4 places, halves to even."""
    return F.bround(as_number(c), 4).cast(PRICE_TYPE)


def read_timestamp(c: Column) -> Column:
    """Zoneless timestamp of text ``yyyy-MM-dd HH:mm:ss[.ffffff]``; null when it is anything else."""
    return F.when(c.rlike(_TIMESTAMP_SHAPE), c).try_cast("timestamp_ntz")


def parse_timestamp(c: Column, date_format: str | None = None) -> Column:
    """Parse zoneless timestamp text: ``yyyy-MM-dd HH:mm:ss[.ffffff]``, or ``date_format`` when given.

    Null stays null.  Text that does not parse fails the job, whatever the
    session's ANSI setting, instead of silently becoming null.  Without a
    format, the shape check pins the layout, so Spark's own string-to-timestamp
    cast (which also rejects impossible dates such as 30 February) does the
    parsing; it is several times faster than a pattern-driven formatter.
    A format such as ``M/d/yyyy H:mm`` uses Spark's datetime patterns.
    """
    if date_format is None:
        parsed = read_timestamp(c)
    else:
        parsed = F.to_timestamp_ntz(c, F.lit(date_format))
    unparseable = F.raise_error(F.concat(F.lit("unparseable InvoiceDate: "), c)).cast("timestamp_ntz")
    # Parsing is the dearest part of cleaning a line, so the parsed value stands here only once.
    return F.coalesce(parsed, F.when(c.isNotNull(), unparseable))


def timestamp_text(c: Column) -> Column:
    """Zoneless timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Built from the timestamp's own text rather than ``date_format`` so that the
    session time zone never shifts a wall-clock value.
    """
    return F.substring(c.cast("string"), 1, 19)


def whole_seconds(c: Column) -> Column:
    """Zoneless timestamp cut to whole seconds, independent of the session zone."""
    return timestamp_text(c).cast("timestamp_ntz")


def month_text(c: Column) -> Column:
    """``yyyy-MM`` of a zoneless timestamp."""
    return F.substring(c.cast("string"), 1, 7)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Quantity x price, exact to 4 places."""
    return (quantity * price).cast(REVENUE_TYPE)


def money(c: Column, places: int = 2) -> Column:
    """Exact decimal rounded half away from zero, returned as a double."""
    return F.round(c, places).cast("double")


def percent_of(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when the whole is zero or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def cut_count(n: Column, fraction) -> Column:
    """ceil(fraction x n), computed in decimal so that 0.07 x 100 is exactly 7."""
    frac = F.lit(Decimal(str(fraction)))
    return F.ceil(n.cast("decimal(38,0)") * frac).cast("long")


def segment_labels(fraction) -> tuple[str, str]:
    """Labels of the top and remaining segments for a top fraction (0.10 -> Top 10%)."""
    pct = Decimal(str(fraction)) * 100
    rest = Decimal(100) - pct
    return f"Top {_plain(pct)}%", f"Remaining {_plain(rest)}%"


def _plain(d: Decimal) -> str:
    text = format(d.normalize(), "f")
    return text
