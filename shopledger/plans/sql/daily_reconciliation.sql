, net AS (SELECT account_id, transaction_date AS date, sum(amount) AS bank FROM current_bank GROUP BY ALL)
SELECT s.id AS sale_id, s.account_id, s.sale_date AS date, s.amount AS sales, coalesce(n.bank, 0) AS bank,
       s.amount - coalesce(n.bank, 0) AS difference
FROM current_sales s LEFT JOIN net n ON n.account_id = s.account_id AND n.date = s.sale_date
