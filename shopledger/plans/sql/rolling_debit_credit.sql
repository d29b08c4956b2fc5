, p AS (
  SELECT account_id, strftime(transaction_date, '%Y-%m') AS month,
         abs(coalesce(sum(amount) FILTER (WHERE transaction_type = 'debit'), 0)) AS debit,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'credit'), 0) AS credit
  FROM current_bank WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT account_id, month, debit, credit,
       CASE WHEN count(*) OVER w = 3 THEN avg(debit::DOUBLE) OVER w END AS debit_avg,
       CASE WHEN count(*) OVER w = 3 THEN avg(credit::DOUBLE) OVER w END AS credit_avg
FROM p WINDOW w AS (PARTITION BY account_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
