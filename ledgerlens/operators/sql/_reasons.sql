-- Every raw line with the first cleaning rule it fails (null when it passes all five).
SELECT *,
       CASE
         WHEN Invoice IS NULL OR StockCode IS NULL THEN 'missing_key'
         WHEN starts_with(Invoice, 'C') THEN 'cancelled'
         WHEN NOT regexp_full_match(StockCode, '[0-9]{5,6}[A-Z]?') THEN 'non_product'
         WHEN NOT coalesce(TRY_CAST(Quantity AS DECIMAL(38,18)) > 0 AND TRY_CAST(Price AS DECIMAL(38,18)) > 0, false)
           THEN 'non_positive'
         WHEN Customer_ID IS NULL THEN 'missing_customer'
       END AS reason
FROM invoice_lines
