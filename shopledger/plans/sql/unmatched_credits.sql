, s AS (SELECT id AS sale_id, account_id, sale_date AS date, amount,
               row_number() OVER (PARTITION BY account_id, sale_date, amount ORDER BY id) AS k FROM current_sales),
c AS (SELECT id AS bank_id, account_id, transaction_date AS date, amount,
             row_number() OVER (PARTITION BY account_id, transaction_date, amount ORDER BY id) AS k
      FROM current_bank WHERE transaction_type = 'credit' AND transaction_date IS NOT NULL)
SELECT c.bank_id, c.account_id, c.date, c.amount FROM c ANTI JOIN s USING (account_id, date, amount, k)
WHERE EXISTS (SELECT 1 FROM current_sales x WHERE x.account_id = c.account_id AND x.sale_date = c.date)
