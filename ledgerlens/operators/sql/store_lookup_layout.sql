SELECT * FROM ledger_lines
