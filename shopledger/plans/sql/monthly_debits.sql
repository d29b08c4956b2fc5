SELECT account_id, strftime(transaction_date, '%Y-%m') AS month, abs(sum(amount)) AS total
FROM current_bank WHERE transaction_type = 'debit' AND transaction_date IS NOT NULL GROUP BY ALL
