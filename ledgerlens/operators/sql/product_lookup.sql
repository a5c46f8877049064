SELECT * FROM ledger_lines
WHERE StockCode = (SELECT StockCode FROM ledger_lines GROUP BY StockCode ORDER BY COUNT(*) DESC, StockCode LIMIT 1)
