-- Pareto ranking of products within each country.
WITH pc AS (
  SELECT Country, StockCode, SUM(LineRevenue) AS rev, COUNT(DISTINCT Invoice) AS orders
  FROM ledger_lines GROUP BY Country, StockCode
), r AS (
  SELECT *,
         RANK() OVER (PARTITION BY Country ORDER BY rev DESC) AS rnk,
         COUNT(*) OVER (PARTITION BY Country) AS n,
         SUM(rev) OVER (PARTITION BY Country) AS total,
         SUM(rev) OVER (PARTITION BY Country ORDER BY rev DESC, StockCode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM pc
)
SELECT Country, CAST(rnk AS BIGINT) AS RevenueRank, StockCode, CAST(ROUND(rev, 2) AS DOUBLE) AS TotalRevenue,
       CAST(orders AS BIGINT) AS NumberOfOrders,
       ROUND(100.0 * CAST(rev AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Revenue %",
       ROUND(100.0 * CAST(running AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Cumulative Revenue %",
       CASE WHEN rnk <= CEIL(n * 0.10) THEN 'Top 10%' ELSE 'Remaining 90%' END AS ParetoSegment
FROM r
