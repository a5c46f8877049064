WITH years AS (
    SELECT StockCode,
           COALESCE(SUM(LineRevenue) FILTER (InvoiceDate < TIMESTAMP '2010-12-01'), 0)::DECIMAL(38,4) AS r1,
           COALESCE(SUM(LineRevenue) FILTER (InvoiceDate >= TIMESTAMP '2010-12-01'), 0)::DECIMAL(38,4) AS r2,
           COALESCE(SUM(Quantity) FILTER (InvoiceDate < TIMESTAMP '2010-12-01'), 0)::HUGEINT AS u1,
           COALESCE(SUM(Quantity) FILTER (InvoiceDate >= TIMESTAMP '2010-12-01'), 0)::HUGEINT AS u2
    FROM ledger_lines WHERE InvoiceDate IS NOT NULL GROUP BY StockCode
),
effects AS (
    SELECT *, u1 > 0 AND u2 > 0 AS both_years,
           SIGN(u2 - u1)::INT * (((r1 * 10000)::HUGEINT * ABS(u2 - u1) * 2 + u1 * 100) // (GREATEST(u1, 1) * 200)) AS cents
    FROM years
)
SELECT StockCode, r1 AS FirstRevenue, r2 AS SecondRevenue,
       CASE WHEN both_years THEN cents::DECIMAL(34,0) * 0.01 ELSE 0 END::DECIMAL(38,4) AS volume_effect,
       CASE WHEN both_years THEN r2 - r1 - cents::DECIMAL(34,0) * 0.01 ELSE 0 END::DECIMAL(38,4) AS price_effect,
       CASE WHEN both_years THEN 0 ELSE r2 - r1 END::DECIMAL(38,4) AS range_effect
FROM effects
