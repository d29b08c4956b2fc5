, accts AS (SELECT account_id FROM current_sales UNION SELECT account_id FROM current_bank),
days AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date),
s AS (SELECT account_id, sale_date AS date, sum(amount) AS v FROM current_sales GROUP BY ALL),
c AS (SELECT account_id, transaction_date AS date, sum(amount) AS v FROM current_bank WHERE transaction_type = 'credit' GROUP BY ALL),
g AS (
  SELECT a.account_id, d.date, coalesce(s.v, 0) AS sales_amount, coalesce(c.v, 0) AS credit_amount
  FROM accts a CROSS JOIN days d
  LEFT JOIN s ON s.account_id = a.account_id AND s.date = d.date
  LEFT JOIN c ON c.account_id = a.account_id AND c.date = d.date
)
SELECT *, credit_amount - sales_amount AS difference,
       sum(credit_amount - sales_amount) OVER (PARTITION BY account_id ORDER BY date) AS accumulated
FROM g
