WITH products AS (SELECT StockCode, SUM(LineRevenue) AS revenue FROM ledger_lines GROUP BY StockCode),
segments AS (
    SELECT StockCode,
           CASE WHEN RANK() OVER (ORDER BY revenue DESC) <= CEIL(COUNT(*) OVER () / 10.0)
                THEN 'Top 10%' ELSE 'Remaining 90%' END AS ParetoSegment
    FROM products
),
lines AS (
    SELECT l.*, strftime(InvoiceDate, '%Y-%m') AS month, ParetoSegment
    FROM ledger_lines l JOIN segments USING (StockCode)
)
SELECT GROUPING(month) = 0 AS by_month, GROUPING(Country) = 0 AS by_country, GROUPING(ParetoSegment) = 0 AS by_segment,
       month, Country, ParetoSegment,
       COUNT(*) AS Lines, SUM(Quantity)::BIGINT AS Units, SUM(LineRevenue) AS Revenue,
       COUNT(DISTINCT Invoice) AS Orders, COUNT(DISTINCT CustomerID) AS Customers, COUNT(DISTINCT StockCode) AS Products
FROM lines
GROUP BY CUBE (month, Country, ParetoSegment)
