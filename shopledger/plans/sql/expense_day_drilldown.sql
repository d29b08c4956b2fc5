SELECT id AS bank_id, account_id, description, amount, source_file
FROM current_bank WHERE transaction_type = 'debit' AND transaction_date = DATE '2024-03-15'
