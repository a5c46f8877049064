WITH seg AS (SELECT StockCode, ParetoSegment FROM ({products}) r)
SELECT ParetoSegment, CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(COUNT(DISTINCT Invoice) AS BIGINT) AS Invoices, CAST(COUNT(*) AS BIGINT) AS Lines
FROM ledger_lines JOIN seg USING (StockCode)
GROUP BY ParetoSegment
