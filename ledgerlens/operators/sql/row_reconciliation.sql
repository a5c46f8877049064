WITH loaded AS (SELECT COUNT(*) AS n FROM invoice_lines),
     kept AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM ({kept_lines}) k) d)
SELECT CAST(loaded.n AS BIGINT) AS RowsLoaded, CAST(kept.n AS BIGINT) AS RowsKept,
       CAST(loaded.n - kept.n AS BIGINT) AS RowsRemoved
FROM loaded, kept
