SELECT account_id, category, sum(amount) AS total FROM classified GROUP BY ALL
