SELECT * FROM ledger_lines
WHERE Invoice = (SELECT Invoice FROM ledger_lines ORDER BY LineRevenue DESC, Invoice LIMIT 1)
