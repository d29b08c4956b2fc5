, s AS (SELECT account_id, strftime(sale_date, '%Y-%m') AS month, sum(amount) AS sales_total FROM current_sales GROUP BY ALL),
c AS (SELECT account_id, strftime(transaction_date, '%Y-%m') AS month, sum(amount) AS bank_total
      FROM current_bank WHERE transaction_type = 'credit' AND transaction_date IS NOT NULL GROUP BY ALL)
SELECT s.account_id, s.month, s.sales_total, coalesce(c.bank_total, 0) AS bank_total,
       s.sales_total - coalesce(c.bank_total, 0) AS difference
FROM s LEFT JOIN c USING (account_id, month)
