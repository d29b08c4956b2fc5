, sale_versions AS (
  SELECT *, lower(strip_accents(trim(payment_method))) AS k,
         loaded_at < date_trunc('month', sale_date) + INTERVAL 1 MONTH + INTERVAL 8 DAY AS in_time FROM till_sales
),
bank_versions AS (
  SELECT *, lower(strip_accents(trim(description))) AS k,
         loaded_at < date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 8 DAY AS in_time
  FROM bank_movements WHERE transaction_date IS NOT NULL
),
versions AS (
  SELECT arg_min(account_id, id) AS account_id, sale_date AS day, true AS at_close, 'sale' AS type, arg_max(amount, id) AS amount
  FROM sale_versions WHERE in_time GROUP BY shop_id, sale_date, k
  UNION ALL
  SELECT arg_min(account_id, id), sale_date, false, 'sale', arg_max(amount, id) FROM sale_versions GROUP BY shop_id, sale_date, k
  UNION ALL
  SELECT account_id, transaction_date, true, arg_max(transaction_type, id), amount
  FROM bank_versions WHERE in_time GROUP BY account_id, transaction_date, amount, k
  UNION ALL
  SELECT account_id, transaction_date, false, arg_max(transaction_type, id), amount
  FROM bank_versions GROUP BY account_id, transaction_date, amount, k
),
months AS (
  SELECT account_id, strftime(day, '%Y-%m') AS month,
         coalesce(sum(amount) FILTER (WHERE type = 'sale' AND at_close), 0) AS sales_at_close,
         coalesce(sum(amount) FILTER (WHERE type = 'sale' AND NOT at_close), 0) AS sales_now,
         coalesce(sum(amount) FILTER (WHERE type = 'credit' AND at_close), 0) AS credits_at_close,
         coalesce(sum(amount) FILTER (WHERE type = 'credit' AND NOT at_close), 0) AS credits_now,
         abs(coalesce(sum(amount) FILTER (WHERE type = 'debit' AND at_close), 0)) AS debits_at_close,
         abs(coalesce(sum(amount) FILTER (WHERE type = 'debit' AND NOT at_close), 0)) AS debits_now
  FROM versions GROUP BY ALL
)
SELECT * FROM months
WHERE sales_at_close <> sales_now OR credits_at_close <> credits_now OR debits_at_close <> debits_now
