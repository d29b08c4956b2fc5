, g AS (
  SELECT account_id, category, count(*) AS tx_count, sum(abs(amount)) AS total_amount FROM best_match
  WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
t AS (SELECT *, sum(total_amount) OVER (PARTITION BY account_id) AS total_expenses,
             sum(tx_count) OVER (PARTITION BY account_id) AS total_tx FROM g)
SELECT account_id, category, tx_count, total_amount,
       CASE WHEN total_expenses = 0 THEN 0.0 ELSE 100.0 * total_amount::DOUBLE / total_expenses::DOUBLE END AS percent,
       CASE WHEN percent >= 50 THEN 'high' WHEN percent >= 25 THEN 'medium' ELSE 'low' END AS band,
       total_expenses, total_tx,
       row_number() OVER (PARTITION BY account_id ORDER BY total_amount DESC, category COLLATE "C") AS position
FROM t
