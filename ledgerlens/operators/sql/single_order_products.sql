WITH inv AS (SELECT StockCode, MIN(Invoice) AS Invoice FROM ledger_lines GROUP BY StockCode HAVING MIN(Invoice) = MAX(Invoice))
SELECT r.StockCode, inv.Invoice, CAST(r.TotalUnitsSold AS BIGINT) AS TotalUnitsSold, CAST(ROUND(r.rev, 2) AS DOUBLE) AS TotalRevenue,
       CAST(r.rnk AS BIGINT) AS RevenueRank, r.ParetoSegment
FROM ({products}) r JOIN inv USING (StockCode)
