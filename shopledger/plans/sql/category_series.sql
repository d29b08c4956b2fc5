, evo AS (
  SELECT account_id, date_trunc('month', transaction_date)::DATE AS period, category, sum(abs(amount)) AS total
  FROM all_matches
  WHERE category IN ('Compras', 'Fornecedores', 'Combustível')
    AND transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
),
accounts AS (SELECT DISTINCT account_id FROM debits),
requested AS (SELECT * FROM (VALUES ('Compras', 1), ('Fornecedores', 2), ('Combustível', 3)) t(name, list_position))
SELECT a.account_id, r.name, r.list_position,
       coalesce((SELECT list(strftime(e.period, '%Y-%m-%d') ORDER BY e.period) FROM evo e
                 WHERE e.account_id = a.account_id AND e.category = r.name), []) AS x,
       coalesce((SELECT list(e.total ORDER BY e.period) FROM evo e
                 WHERE e.account_id = a.account_id AND e.category = r.name), []) AS y
FROM accounts a CROSS JOIN requested r
