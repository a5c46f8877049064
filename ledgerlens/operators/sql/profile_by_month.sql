SELECT strftime(InvoiceDate, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS Transactions,
       CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS Customers, CAST(COUNT(DISTINCT StockCode) AS BIGINT) AS Products,
       CAST(COUNT(DISTINCT Country) AS BIGINT) AS Countries, CAST(ROUND(SUM(LineRevenue), 2) AS DOUBLE) AS Revenue
FROM ledger_lines GROUP BY 1
