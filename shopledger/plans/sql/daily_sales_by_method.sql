SELECT account_id, sale_date AS date,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'Cartão Débito'), 0) AS sales_card,
       coalesce(sum(amount) FILTER (WHERE payment_method = 'Dinheiro'), 0) AS sales_cash,
       sales_card + sales_cash AS sales_total
FROM current_sales GROUP BY ALL
