WITH r AS ({products}),
     f(fraction) AS (VALUES (0.01), (0.05), (0.10), (0.20), (0.50)),
     cuts AS (SELECT fraction, CAST(CEIL((SELECT MAX(n) FROM r) * fraction) AS BIGINT) AS cut FROM f)
SELECT CAST(fraction AS DOUBLE) AS fraction, cut,
       CAST((SELECT COUNT(*) FROM r WHERE rnk <= cut) AS BIGINT) AS top_products,
       100.0 * CAST(coalesce((SELECT SUM(rev) FROM r WHERE rnk <= cut), 0) AS DOUBLE)
             / NULLIF(CAST((SELECT SUM(rev) FROM r) AS DOUBLE), 0) AS revenue_share
FROM cuts
