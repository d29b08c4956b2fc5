SELECT * FROM ledger_rows
