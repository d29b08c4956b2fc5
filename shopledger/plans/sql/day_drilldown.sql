SELECT id AS sale_id, account_id, shop_id, payment_method, amount, source_file
FROM current_sales WHERE sale_date = DATE '2024-03-15'
