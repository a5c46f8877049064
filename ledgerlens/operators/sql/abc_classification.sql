WITH pr AS (SELECT StockCode, SUM(LineRevenue) AS rev FROM ledger_lines GROUP BY StockCode),
     g AS (SELECT *, coalesce(SUM(rev) OVER (ORDER BY rev DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
                     - COUNT(*) OVER (PARTITION BY rev) * rev AS greater,
                  SUM(rev) OVER () AS total FROM pr),
     s AS (SELECT *, 100.0 * CAST(greater AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS prior_share FROM g)
SELECT StockCode, CAST(ROUND(rev, 2) AS DOUBLE) AS TotalRevenue, prior_share,
       CASE WHEN prior_share IS NULL THEN NULL WHEN prior_share < 80 THEN 'A' WHEN prior_share < 95 THEN 'B' ELSE 'C' END AS class
FROM s
