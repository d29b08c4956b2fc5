, s AS (SELECT id AS sale_id, account_id, sale_date AS date, amount,
               row_number() OVER (PARTITION BY account_id, sale_date, amount ORDER BY id) AS k FROM current_sales),
c AS (SELECT id AS bank_id, account_id, transaction_date AS date, amount,
             row_number() OVER (PARTITION BY account_id, transaction_date, amount ORDER BY id) AS k
      FROM current_bank WHERE transaction_type = 'credit' AND transaction_date IS NOT NULL)
SELECT s.sale_id, c.bank_id, s.account_id, s.date, s.amount
FROM s JOIN c USING (account_id, date, amount, k)
