WITH v AS (SELECT StockCode, list_sort(list(DISTINCT Description)) AS variants
           FROM ledger_lines WHERE Description IS NOT NULL GROUP BY StockCode)
SELECT StockCode, CAST(len(variants) AS BIGINT) AS n_variants, variants, variants[len(variants)] AS reported
FROM v WHERE len(variants) >= 2
