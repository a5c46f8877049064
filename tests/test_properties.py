"""Properties of the reports: empty input, segment size, monotone shares, and independence from
partitioning, session time zone and Python evaluation."""

import datetime as dt
from collections import Counter
from decimal import ROUND_CEILING, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.columns import RAW_COLUMNS, SALES_SCHEMA
from ledgerlens.operators import cleaning, pareto, profiles
from ledgerlens.plans import jobs
from ledgerlens.plans.tables import raw_lines, sales_lines


def _lines(spark, revenues):
    rows = [
        (f"{500000 + i}", f"{10000 + i}", "item", 1, dt.datetime(2011, 1, 1), Decimal(r).scaleb(-2), 12000, "UK", Decimal(r).scaleb(-2))
        for i, r in enumerate(revenues)
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_empty_input(spark):
    empty = spark.createDataFrame([], SALES_SCHEMA)
    assert pareto.pareto_ranking(empty).count() == 0
    assert pareto.pareto_summary(empty).count() == 0
    profile = profiles.table_profile(empty).collect()
    assert len(profile) == 1 and profile[0]["Transactions"] == 0 and profile[0]["Date from"] is None
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert [r.RowsRemoved for r in cleaning.cleaning_funnel(raw).collect()] == [0] * 6
    assert cleaning.clean_lines(raw).count() == 0


@settings(max_examples=10, deadline=None)
@given(revenues=st.lists(st.integers(min_value=0, max_value=30), min_size=1, max_size=80))
def test_top_segment_and_running_share(spark, revenues):
    rows = pareto.pareto_ranking(_lines(spark, revenues)).collect()
    n = len(revenues)
    cut = int((Decimal("0.10") * n).to_integral_value(rounding=ROUND_CEILING))
    top = [r for r in rows if r.ParetoSegment == "Top 10%"]
    assert len(top) >= cut
    assert all(r.RevenueRank <= cut for r in top)
    shares = [r["Cumulative Revenue %"] for r in rows]
    if sum(revenues) > 0:
        assert all(a <= b for a, b in zip(shares, shares[1:]))
        assert abs(shares[-1] - 100.0) < 1e-9
    else:
        assert all(s is None for s in shares)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    lines = sales_lines(spark, sf001)
    one = Counter(map(tuple, pareto.pareto_ranking(lines.coalesce(1)).collect()))
    many = Counter(map(tuple, pareto.pareto_ranking(lines.repartition(13)).collect()))
    assert one == many
    raw = raw_lines(spark, sf001)
    assert Counter(map(tuple, cleaning.cleaning_funnel(raw.repartition(5)).collect())) == Counter(
        map(tuple, cleaning.cleaning_funnel(raw).collect())
    )


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    raw = raw_lines(spark, sf001)
    try:
        results = []
        for zone in ("UTC", "Pacific/Chatham", "America/Sao_Paulo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            clean = cleaning.clean_lines(raw)
            results.append((Counter(map(tuple, clean.collect())), tuple(profiles.table_profile(clean).first())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize(
    "job",
    [jobs.clean_transactions, jobs.cleaning_funnel, jobs.product_revenue, jobs.pareto_ranking, jobs.pareto_summary,
     jobs.table_profile, jobs.segment_customer_reach, jobs.country_pareto],
)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
