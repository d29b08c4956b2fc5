SELECT account_id, tpa_number, strftime(data, '%Y-%m') AS month, sum(montante) AS gross,
       sum(coalesce(tsc, 0)) AS fees,
       CASE WHEN sum(montante) = 0 THEN 0.0 ELSE sum(coalesce(tsc, 0))::DOUBLE / sum(montante)::DOUBLE END AS fee_rate
FROM current_terminal GROUP BY ALL
