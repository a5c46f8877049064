WITH revenue AS (SELECT StockCode, SUM(LineRevenue) AS revenue FROM ledger_lines GROUP BY StockCode),
ranked AS (SELECT *, RANK() OVER (ORDER BY revenue DESC) AS rnk FROM revenue),
texts AS (
    SELECT StockCode, COUNT(*) AS uses,
           TRIM(regexp_replace(UPPER(Description), '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS name
    FROM ledger_lines WHERE Description IS NOT NULL GROUP BY StockCode, name
),
names AS (
    SELECT StockCode, name FROM texts WHERE name <> ''
    QUALIFY ROW_NUMBER() OVER (PARTITION BY StockCode ORDER BY uses DESC, name DESC) = 1
),
articles AS (
    SELECT ANY_VALUE(name) AS name, LIST(StockCode ORDER BY StockCode) AS codes, SUM(revenue) AS revenue, MIN(rnk) AS best
    FROM ranked LEFT JOIN names USING (StockCode)
    GROUP BY COALESCE('n' || name, 'c' || StockCode)
),
merged AS (SELECT *, RANK() OVER (ORDER BY revenue DESC) AS rnk FROM articles)
SELECT name AS Name, codes AS StockCodes, revenue AS Revenue, best AS best_rank, rnk AS merged_rank
FROM merged WHERE LEN(codes) > 1
