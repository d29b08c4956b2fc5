, accts AS (SELECT account_id FROM current_sales UNION SELECT account_id FROM current_bank),
prev AS (
  SELECT a.account_id,
         coalesce((SELECT max(movement_date) FROM current_bank b
                   WHERE b.account_id = a.account_id AND b.transaction_type = 'credit'
                     AND contains(b.description, 'DEPOSITO') AND b.movement_date < DATE '2024-01-01'),
                  DATE '1900-01-01') AS previous_deposit_date
  FROM accts a
)
SELECT p.account_id, p.previous_deposit_date,
       coalesce((SELECT sum(amount) FROM current_sales s
                 WHERE s.account_id = p.account_id AND s.payment_method = 'Dinheiro'
                   AND s.sale_date >= p.previous_deposit_date AND s.sale_date < DATE '2024-01-01'), 0) AS opening_cash
FROM prev p
