"""A 22-line delivery exercising every cleaning rule, as raw text rows.

The lines are made up for the tests.  ``expect`` names what cleaning does
with each line and is not part of the delivery.
"""

from ledgerlens.functions.columns import RAW_COLUMNS

GOLDEN_CSV = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country,expect
500001,10001,RED MUG,10,2010-01-04 09:00:00,2.50,12001.0,United Kingdom,kept
500001,10001,RED MUG,10,2010-01-04 09:00:00,2.50,12001.0,United Kingdom,duplicate
500001,10001,RED MUG,10,2010-01-04 09:00:00,2.50001,12001,United Kingdom,duplicate
500002,10001,red mug,10,2010-02-01 10:30:00,2.50,12002.0,France,kept
500001,10002B,"7"" FRAME, £",4,2010-01-04 09:00:00,5.00,12001.0,United Kingdom,kept
c500003,100003,,2.7,2010-03-01 12:00:00,10.00,12003.0,,kept
c500003,100003,,2,2010-03-01 12:00:00,10.00,12003.0,NA,duplicate
500004,10004,CANDLE,5,,2.00,12002.0,France,kept
500005,10005,PIN,3,2010-04-01 08:15:00,0.00004,12001.0,United Kingdom,kept
500005,10005,PIN,0.5,2010-04-01 08:15:00,1.00,12001.0,United Kingdom,kept
,10001,RED MUG,1,2010-01-05 09:00:00,2.50,12001.0,France,missing_key
500006,,RED MUG,1,2010-01-05 09:00:00,2.50,12001.0,France,missing_key
C500007,POST,POSTAGE,-1,not a date,18.00,,France,cancelled
500008,POST,POSTAGE,1,2010-01-05 09:00:00,18.00,12001.0,France,non_product
500008,1000,SHORT,1,2010-01-05 09:00:00,1.00,12001.0,France,non_product
500008,1000001,LONG,1,2010-01-05 09:00:00,1.00,12001.0,France,non_product
500008,10002b,LOWER,1,2010-01-05 09:00:00,1.00,12001.0,France,non_product
500008,10002BL,TWO,1,2010-01-05 09:00:00,1.00,12001.0,France,non_product
500009,10001,RED MUG,-3,2010-01-05 09:00:00,2.50,12001.0,France,non_positive
500009,10001,RED MUG,3,2010-01-05 09:00:00,0,,France,non_positive
500009,10001,RED MUG,3,2010-01-05 09:00:00,NaN,12001.0,France,non_positive
500009,10001,RED MUG,3,2010-01-05 09:00:00,2.50,,France,missing_customer
'''


def golden_bytes(drop_expect: bool = True) -> bytes:
    text = GOLDEN_CSV
    if drop_expect:
        text = "\n".join(line.rsplit(",", 1)[0] for line in text.strip().split("\n")) + "\n"
    return text.encode("latin-1")


def golden_listing(spark, name="/landing/drop/golden.csv", content=None):
    import datetime as dt

    content = golden_bytes() if content is None else content
    return spark.createDataFrame(
        [(name, dt.datetime(2010, 5, 1), len(content), bytearray(content))],
        "path string, modificationTime timestamp_ntz, length bigint, content binary",
    )


def golden_raw(spark):
    """The golden delivery as a raw-lines table (missing tokens already null)."""
    from ledgerlens.sources.delimited import csv_lines

    return csv_lines(golden_listing(spark)).select(*RAW_COLUMNS)
