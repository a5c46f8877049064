WITH items AS (SELECT DISTINCT Invoice, StockCode FROM ledger_lines),
total AS (SELECT COUNT(DISTINCT Invoice) AS n FROM ledger_lines),
sold AS (SELECT StockCode, COUNT(*) AS n FROM items GROUP BY StockCode),
pairs AS (
    SELECT a.StockCode AS product_a, b.StockCode AS product_b, COUNT(*) AS orders
    FROM items a JOIN items b ON a.Invoice = b.Invoice AND a.StockCode < b.StockCode
    GROUP BY a.StockCode, b.StockCode
)
SELECT product_a, product_b, orders,
       100.0::DOUBLE * orders / total.n AS support,
       100.0::DOUBLE * orders / a.n AS confidence_ab,
       100.0::DOUBLE * orders / b.n AS confidence_ba,
       orders::DOUBLE * total.n / (a.n * b.n) AS lift
FROM pairs, total, sold a, sold b
WHERE a.StockCode = product_a AND b.StockCode = product_b AND 100 * orders >= total.n
