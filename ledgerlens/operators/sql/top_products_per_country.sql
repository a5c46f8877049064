WITH per AS (SELECT Country, StockCode, SUM(LineRevenue) AS rev FROM ledger_lines GROUP BY Country, StockCode),
     ranked AS (SELECT *, RANK() OVER (PARTITION BY Country ORDER BY rev DESC) AS rnk FROM per)
SELECT Country, StockCode, CAST(rnk AS BIGINT) AS rank, CAST(ROUND(rev, 2) AS DOUBLE) AS TotalRevenue
FROM ranked WHERE rnk <= 5
