-- Product revenue with rank, running revenue in (revenue desc, code) order, and totals.
WITH pr AS (
  SELECT StockCode, MAX(Description) AS ProductDescription, SUM(Quantity) AS TotalUnitsSold,
         SUM(LineRevenue) AS rev, COUNT(DISTINCT Invoice) AS NumberOfOrders
  FROM ledger_lines GROUP BY StockCode
)
SELECT *,
       RANK() OVER (ORDER BY rev DESC) AS rnk,
       COUNT(*) OVER () AS n,
       SUM(rev) OVER () AS total,
       SUM(rev) OVER (ORDER BY rev DESC, StockCode ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
       CASE WHEN RANK() OVER (ORDER BY rev DESC) <= CEIL(COUNT(*) OVER () * 0.10) THEN 'Top 10%' ELSE 'Remaining 90%' END AS ParetoSegment
FROM pr
