SELECT ParetoSegment, CAST(COUNT(*) AS BIGINT) AS ProductCount,
       CAST(ROUND(SUM(rev), 2) AS DOUBLE) AS SegmentRevenue,
       ROUND(100.0 * CAST(SUM(rev) AS DOUBLE) / NULLIF(CAST(MAX(total) AS DOUBLE), 0), 2) AS "SegmentRevenuePct (%)",
       CAST(SUM(TotalUnitsSold) AS BIGINT) AS SegmentUnitsSold,
       CAST(SUM(NumberOfOrders) AS BIGINT) AS SegmentOrders
FROM ({products}) AS r
GROUP BY ParetoSegment
ORDER BY ParetoSegment DESC
