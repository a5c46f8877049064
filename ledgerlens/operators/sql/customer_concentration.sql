-- Pareto ranking of customers by spend.
WITH c AS (
  SELECT CustomerID, SUM(Quantity) AS units, SUM(LineRevenue) AS rev, COUNT(DISTINCT Invoice) AS orders
  FROM ledger_lines WHERE CustomerID IS NOT NULL GROUP BY CustomerID
), r AS (
  SELECT *,
         RANK() OVER (ORDER BY rev DESC) AS rnk,
         COUNT(*) OVER () AS n,
         SUM(rev) OVER () AS total,
         SUM(rev) OVER (ORDER BY rev DESC, CustomerID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM c
)
SELECT CAST(rnk AS BIGINT) AS RevenueRank, CustomerID, CAST(units AS BIGINT) AS TotalUnitsBought,
       CAST(ROUND(rev, 2) AS DOUBLE) AS TotalRevenue, CAST(orders AS BIGINT) AS NumberOfOrders,
       ROUND(100.0 * CAST(rev AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Revenue %",
       ROUND(100.0 * CAST(running AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS "Cumulative Revenue %",
       CASE WHEN rnk <= CEIL(n * 0.10) THEN 'Top 10%' ELSE 'Remaining 90%' END AS ParetoSegment
FROM r
ORDER BY rnk, CustomerID
