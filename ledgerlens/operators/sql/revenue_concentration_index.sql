WITH pr AS (SELECT StockCode, CAST(SUM(LineRevenue) AS DOUBLE) AS x, SUM(LineRevenue) AS xd FROM ledger_lines GROUP BY StockCode),
     o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY xd, StockCode) AS i FROM pr),
     a AS (SELECT COUNT(*) AS n, SUM(i * x) AS ix, CAST(SUM(xd) AS DOUBLE) AS t, SUM(x * x) AS sq FROM o),
     top AS (SELECT CAST(SUM(rev) AS DOUBLE) AS top FROM ({products}) r WHERE ParetoSegment = 'Top 10%')
SELECT CAST(n AS BIGINT) AS products,
       CASE WHEN n > 0 AND t > 0 THEN 2 * ix / (n * t) - (n + 1.0) / n END AS gini,
       CASE WHEN n > 0 AND t > 0 THEN sq / (t * t) END AS hhi,
       CASE WHEN n > 0 AND t > 0 THEN 100.0 * coalesce(top, 0) / t END AS top_share
FROM a, top
