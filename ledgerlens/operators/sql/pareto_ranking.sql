SELECT CAST(rnk AS BIGINT) AS RevenueRank, StockCode, ProductDescription, CAST(TotalUnitsSold AS BIGINT) AS TotalUnitsSold,
       CAST(ROUND(rev, 2) AS DOUBLE) AS TotalRevenue, CAST(NumberOfOrders AS BIGINT) AS NumberOfOrders,
       ROUND(100.0 * CAST(rev AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Revenue %",
       ROUND(100.0 * CAST(running AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Cumulative Revenue %",
       ParetoSegment
FROM ({products}) AS r
ORDER BY rnk, StockCode
