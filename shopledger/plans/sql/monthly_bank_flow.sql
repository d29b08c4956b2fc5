SELECT account_id, strftime(transaction_date, '%Y-%m') AS period,
       coalesce(sum(abs(amount)) FILTER (WHERE transaction_type = 'debit'), 0) AS expenses,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0) AS sales,
       sales - expenses AS net
FROM current_bank WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL
