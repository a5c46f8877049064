"""Column names and schemas of the raw lines and of the stored sales table."""

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eight column names a delivered file must carry, with their exact case.
REQUIRED_SOURCE_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

# Raw lines as stored in a table: the header's "Customer ID" becomes "Customer_ID".
RAW_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer_ID",
    "Country",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# Cleaned, typed sales lines: the shape of the stored table.
SALES_COLUMNS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "CustomerID",
    "Country",
    "LineRevenue",
)

PRICE_TYPE = DecimalType(18, 4)
REVENUE_TYPE = DecimalType(28, 4)

SALES_SCHEMA = StructType(
    [
        StructField("Invoice", StringType(), True),
        StructField("StockCode", StringType(), True),
        StructField("Description", StringType(), True),
        StructField("Quantity", LongType(), True),
        StructField("InvoiceDate", TimestampNTZType(), True),
        StructField("Price", PRICE_TYPE, True),
        StructField("CustomerID", LongType(), True),
        StructField("Country", StringType(), True),
        StructField("LineRevenue", REVENUE_TYPE, True),
    ]
)

# Names of the two yearly sheets a delivered workbook must hold.
YEAR_SHEETS = ("Year 2009-2010", "Year 2010-2011")
