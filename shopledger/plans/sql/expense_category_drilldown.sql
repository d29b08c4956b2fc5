, g AS (
  SELECT account_id, category, count(*) AS tx_count, sum(amount) AS total_amount FROM all_matches
  WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL
)
SELECT account_id, category, tx_count, total_amount,
       CASE WHEN sum(total_amount) OVER (PARTITION BY account_id) = 0 THEN 0.0
            ELSE 100.0 * total_amount::DOUBLE / (sum(total_amount) OVER (PARTITION BY account_id))::DOUBLE END AS percent,
       row_number() OVER (PARTITION BY account_id ORDER BY total_amount DESC, category COLLATE "C") AS position
FROM g
