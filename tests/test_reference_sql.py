"""Every query that has a SQL statement returns what DuckDB computes from it."""

import math

import duckdb
import pytest

from ledgerlens.operators.reference_sql import reference_queries
from ledgerlens.plans import jobs

TABLES = ("invoice_lines", "ledger_lines")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 3)
    if isinstance(v, list):
        return tuple(v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(reference_queries()))
def test_query_matches_sql(spark, sf001, duck, name):
    expected = duck.execute(reference_queries()[name]).fetchall()
    got = getattr(jobs, name)(spark, sf001).collect()
    assert _bag(got) == _bag(expected)


def test_ranking_order(spark, sf001):
    rows = jobs.pareto_ranking(spark, sf001).collect()
    keys = [(r.RevenueRank, r.StockCode) for r in rows]
    assert keys == sorted(keys)
    cumulative = [r["Cumulative Revenue %"] for r in rows]
    assert all(a <= b for a, b in zip(cumulative, cumulative[1:]))
    assert abs(cumulative[-1] - 100.0) < 1e-9


def test_summary_puts_top_first(spark, sf001):
    rows = jobs.pareto_summary(spark, sf001).collect()
    assert [r.ParetoSegment for r in rows] == ["Top 10%", "Remaining 90%"]
