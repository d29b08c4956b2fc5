SELECT account_id, strftime(transaction_date, '%Y-%m') AS month,
       abs(coalesce(sum(amount) FILTER (WHERE transaction_type = 'debit'), 0)) AS debit,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0) AS credit
FROM current_bank WHERE transaction_date IS NOT NULL GROUP BY ALL
