WITH tagged AS ({reasons}),
     stages(StageOrder, Stage) AS (VALUES (1, 'missing_key'), (2, 'cancelled'), (3, 'non_product'),
                                          (4, 'non_positive'), (5, 'missing_customer')),
     counted AS (SELECT reason, COUNT(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY reason),
     dup AS (SELECT (SELECT COUNT(*) FROM ({kept_lines}) k) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM ({kept_lines}) k2) d) AS n)
SELECT CAST(StageOrder AS BIGINT) AS StageOrder, Stage, CAST(coalesce(counted.n, 0) AS BIGINT) AS RowsRemoved
FROM stages LEFT JOIN counted ON counted.reason = stages.Stage
UNION ALL
SELECT CAST(6 AS BIGINT), 'duplicate', CAST(n AS BIGINT) FROM dup
