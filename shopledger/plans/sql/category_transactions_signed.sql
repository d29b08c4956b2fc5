SELECT m.id, m.rule_id, m.account_id, m.transaction_date AS date, d.description, m.amount, m.category,
       sum(m.amount) OVER (PARTITION BY m.account_id) AS category_total,
       row_number() OVER (PARTITION BY m.account_id ORDER BY m.transaction_date, m.id, m.rule_id) AS position
FROM all_matches m JOIN debits d ON d.id = m.id
WHERE m.category = 'Fornecedores' AND m.transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
