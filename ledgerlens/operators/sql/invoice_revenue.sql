SELECT Invoice, MIN(InvoiceDate) AS InvoiceDate, CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS Customers,
       CAST(COUNT(*) AS BIGINT) AS Lines, CAST(COUNT(DISTINCT StockCode) AS BIGINT) AS Products,
       CAST(SUM(Quantity) AS BIGINT) AS Units, CAST(SUM(LineRevenue) AS DECIMAL(38,4)) AS Revenue
FROM ledger_lines GROUP BY Invoice
