, s AS (SELECT id AS sale_id, account_id, sale_date AS date, amount,
               row_number() OVER (PARTITION BY account_id, sale_date, amount ORDER BY id) AS k FROM current_sales),
c AS (SELECT id AS bank_id, account_id, transaction_date AS date, amount,
             row_number() OVER (PARTITION BY account_id, transaction_date, amount ORDER BY id) AS k
      FROM current_bank WHERE transaction_type = 'credit' AND transaction_date IS NOT NULL),
us AS (SELECT account_id, count(*) AS n FROM s ANTI JOIN c USING (account_id, date, amount, k) GROUP BY ALL),
uc AS (SELECT account_id, count(*) AS n FROM c ANTI JOIN s USING (account_id, date, amount, k)
       WHERE EXISTS (SELECT 1 FROM current_sales x WHERE x.account_id = c.account_id AND x.sale_date = c.date) GROUP BY ALL),
dc AS (SELECT account_id, count(*) AS n FROM (
         SELECT account_id, row_number() OVER (PARTITION BY account_id, transaction_date, amount ORDER BY id) AS r
         FROM current_bank WHERE transaction_type = 'credit') WHERE r > 1 GROUP BY ALL),
a AS (SELECT account_id FROM current_sales UNION SELECT account_id FROM current_bank WHERE transaction_type = 'credit')
SELECT a.account_id, coalesce(us.n, 0) AS unmatched_sales, coalesce(uc.n, 0) AS unmatched_credits,
       coalesce(dc.n, 0) AS duplicate_credits
FROM a LEFT JOIN us USING (account_id) LEFT JOIN uc USING (account_id) LEFT JOIN dc USING (account_id)
