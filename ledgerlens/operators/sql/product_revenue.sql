SELECT StockCode, MAX(Description) AS ProductDescription, CAST(SUM(Quantity) AS BIGINT) AS TotalUnitsSold,
       CAST(SUM(LineRevenue) AS DECIMAL(38,4)) AS TotalRevenue, CAST(COUNT(DISTINCT Invoice) AS BIGINT) AS NumberOfOrders
FROM ledger_lines GROUP BY StockCode
