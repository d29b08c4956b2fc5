SELECT d.deposit_id, d.account_id, d.deposit_date, s.id AS sale_id, s.sale_date, s.amount
FROM exact_deposits d JOIN deposit_prev p USING (account_id, deposit_date)
JOIN current_sales s ON s.account_id = d.account_id AND s.payment_method = 'Dinheiro'
 AND s.sale_date < d.deposit_date AND (p.previous_deposit_date IS NULL OR s.sale_date >= p.previous_deposit_date)
