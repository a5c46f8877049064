-- Raw lines passing the five cleaning rules, normalised, repeats not yet collapsed.
SELECT Invoice,
       StockCode,
       Description,
       CAST(trunc(TRY_CAST(Quantity AS DECIMAL(38,18))) AS BIGINT) AS Quantity,
       CAST(InvoiceDate AS TIMESTAMP) AS InvoiceDate,
       CAST(round_even(TRY_CAST(Price AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS Price,
       CAST(trunc(TRY_CAST(Customer_ID AS DECIMAL(38,18))) AS BIGINT) AS CustomerID,
       Country,
       CAST(CAST(trunc(TRY_CAST(Quantity AS DECIMAL(38,18))) AS BIGINT)
            * CAST(round_even(TRY_CAST(Price AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS DECIMAL(28,4)) AS LineRevenue
FROM invoice_lines
WHERE Invoice IS NOT NULL AND StockCode IS NOT NULL
  AND NOT starts_with(Invoice, 'C')
  AND regexp_full_match(StockCode, '[0-9]{5,6}[A-Z]?')
  AND TRY_CAST(Quantity AS DECIMAL(38,18)) > 0
  AND TRY_CAST(Price AS DECIMAL(38,18)) > 0
  AND Customer_ID IS NOT NULL
