SELECT id AS bank_id, account_id, transaction_date AS date, amount FROM current_bank
WHERE transaction_type = 'credit'
QUALIFY row_number() OVER (PARTITION BY account_id, transaction_date, amount ORDER BY id) > 1
