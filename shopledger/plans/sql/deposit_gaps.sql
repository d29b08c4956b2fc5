SELECT account_id, max(deposit_date) AS last_deposit_date,
       datediff('day', max(deposit_date), DATE '2025-12-31') AS days_since_last_deposit,
       max(deposit_date - previous_deposit_date) AS longest_gap_days
FROM deposit_prev GROUP BY account_id
