SELECT account_id, date_trunc('month', transaction_date)::DATE AS period, category, sum(abs(amount)) AS total
FROM all_matches
WHERE category IN ('Compras', 'Fornecedores', 'Combustível')
  AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
GROUP BY ALL
