SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country, reason
FROM ({reasons}) AS tagged
WHERE reason IS NOT NULL
