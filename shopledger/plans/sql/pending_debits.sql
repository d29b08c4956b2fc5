SELECT id, account_id, description FROM debits
WHERE id NOT IN (SELECT transaction_id FROM rule_assignments)
