SELECT account_id, movement_date AS date,
       coalesce(sum(amount) FILTER (WHERE contains(description, 'POS VENDAS')), 0) AS bank_pos,
       coalesce(sum(amount) FILTER (WHERE contains(description, 'DEPOSITO')), 0) AS bank_deposit
FROM current_bank WHERE transaction_type = 'credit' GROUP BY ALL
