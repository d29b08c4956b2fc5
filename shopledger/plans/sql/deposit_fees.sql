SELECT d.deposit_id, d.account_id, d.deposit_date, d.amount, coalesce(f.tsc, 0) AS tsc
FROM exact_deposits d LEFT JOIN terminal_fees f ON f.account_id = d.account_id AND f.date = d.deposit_date
