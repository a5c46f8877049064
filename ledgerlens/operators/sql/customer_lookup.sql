SELECT * FROM ledger_lines
WHERE CustomerID = (SELECT CustomerID FROM ledger_lines GROUP BY CustomerID ORDER BY COUNT(*) DESC, CustomerID LIMIT 1)
