WITH r AS ({products}),
     t(threshold) AS (VALUES (50.0), (80.0), (95.0)),
     tot AS (SELECT SUM(rev) AS total, COUNT(*) AS n FROM r),
     k AS (
       SELECT threshold,
              (SELECT COUNT(*) FROM r WHERE (r.running - r.rev) * 100 < t.threshold * (SELECT total FROM tot)) AS k
       FROM t)
SELECT CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN (SELECT total FROM tot) > 0 THEN CAST(k AS BIGINT) END AS products_needed,
       CASE WHEN (SELECT total FROM tot) > 0 THEN 100.0 * k / (SELECT n FROM tot) END AS product_share,
       CASE WHEN (SELECT total FROM tot) > 0 THEN
         100.0 * CAST(coalesce((SELECT SUM(rev) FROM r WHERE r.rnk <= k), 0) AS DOUBLE) / CAST((SELECT total FROM tot) AS DOUBLE)
       END AS revenue_share
FROM k
