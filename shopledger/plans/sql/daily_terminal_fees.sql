SELECT account_id, date, tsc FROM terminal_fees
