SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country, LineRevenue,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM ({kept_lines}) AS kept
GROUP BY ALL
HAVING COUNT(*) >= 2
