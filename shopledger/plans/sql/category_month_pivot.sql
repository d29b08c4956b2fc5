, r AS (SELECT account_id, strftime(transaction_date, '%Y-%m') AS month, category, amount FROM classified
        WHERE category IS NOT NULL AND transaction_date IS NOT NULL),
g AS (SELECT m.account_id, m.month, c.category
      FROM (SELECT DISTINCT account_id, month FROM r) m JOIN (SELECT DISTINCT account_id, category FROM r) c USING (account_id))
SELECT g.account_id, g.month, g.category, coalesce(sum(r.amount), 0) AS total
FROM g LEFT JOIN r USING (account_id, month, category) GROUP BY ALL
