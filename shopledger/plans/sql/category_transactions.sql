SELECT id, account_id, transaction_date AS date, description, abs(amount) AS amount, category,
       sum(abs(amount)) OVER (PARTITION BY account_id) AS category_total,
       row_number() OVER (PARTITION BY account_id ORDER BY transaction_date, id) AS position
FROM best_match
WHERE category = 'Fornecedores' AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
