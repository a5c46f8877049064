WITH seg AS (SELECT StockCode, ParetoSegment FROM ({products}) r),
     c AS (
       SELECT CustomerID, SUM(LineRevenue) AS total,
              coalesce(SUM(CASE WHEN ParetoSegment = 'Top 10%' THEN LineRevenue END), 0) AS top
       FROM ledger_lines JOIN seg USING (StockCode)
       GROUP BY CustomerID)
SELECT CustomerID, CAST(ROUND(total, 2) AS DOUBLE) AS TotalRevenue, CAST(ROUND(top, 2) AS DOUBLE) AS TopRevenue,
       ROUND(100.0 * CAST(top AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0), 4) AS top_share
FROM c
