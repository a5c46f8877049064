import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import storage
from ledgerlens.plans.publish import publish_report
from ledgerlens.plans.tables import sales_lines


def test_layout_round_trip_and_replacement(spark, sf001, scratch_dir):
    lines = sales_lines(spark, sf001)
    path = f"{scratch_dir}/sales"
    stored = storage.store_lookup_layout(lines, path)
    assert stored.columns == lines.columns
    assert stored.exceptAll(lines).count() == 0 and lines.exceptAll(stored).count() == 0
    fewer = lines.where(F.col("Country") == "France")
    again = storage.store_lookup_layout(fewer, path)
    assert again.count() == fewer.count()


def test_lookups_prune_the_laid_out_table(spark, sf001, scratch_dir):
    lines = sales_lines(spark, sf001)
    path = f"{scratch_dir}/sales"
    storage.store_lookup_layout(lines, path)
    hits = storage.date_range_lines(spark, path, "2010-03-01 00:00:00", "2010-04-01 00:00:00")
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "InvoiceMonth" in plan
    expected = lines.where((F.col("InvoiceDate") >= "2010-03-01") & (F.col("InvoiceDate") < "2010-04-01")).count()
    assert hits.count() == expected
    code = lines.first().StockCode
    assert storage.product_lookup(spark, path, code).count() == lines.where(F.col("StockCode") == code).count()


def test_publish_fails_without_table(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        publish_report(spark, f"{scratch_dir}/never-written", f"{scratch_dir}/out")


def test_publish_writes_both_datasets(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/report"
    counts = {r.name: r.rows for r in publish_report(spark, sales_lines(spark, sf001), out).collect()}
    assert counts["Pareto_Summary"] == 2
    assert spark.read.parquet(f"{out}/Pareto_Detail").count() == counts["Pareto_Detail"]


def test_sql_over_transactions(spark, sf001):
    sql = "WITH a AS (SELECT StockCode, SUM(LineRevenue) r FROM transactions GROUP BY StockCode), b AS (SELECT COUNT(*) n FROM a) SELECT n FROM b"
    got = storage.sql_over_table(spark, sales_lines(spark, sf001), sql).first().n
    assert got == sales_lines(spark, sf001).select("StockCode").distinct().count()
