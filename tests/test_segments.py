"""Line-level segment reports give the same result whether the segment table is broadcast or shuffled."""

from collections import Counter

import pytest

from ledgerlens.operators import pareto
from ledgerlens.plans.tables import sales_lines


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize(
    "report",
    [pareto.segment_customer_reach, pareto.customer_segment_mix, pareto.revenue_pivot],
)
def test_shuffle_path_equals_broadcast_path(spark, sf001, monkeypatch, report):
    lines = sales_lines(spark, sf001)
    broadcast = _bag(report(lines))
    monkeypatch.setattr(pareto, "SEGMENT_BROADCAST_LIMIT", 0)
    assert _bag(report(lines)) == broadcast
