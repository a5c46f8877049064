SELECT * FROM ledger_lines
WHERE InvoiceDate >= TIMESTAMP '2010-03-01 00:00:00' AND InvoiceDate < TIMESTAMP '2010-04-01 00:00:00'
