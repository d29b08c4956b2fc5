, pend AS (SELECT id, description FROM debits WHERE id NOT IN (SELECT transaction_id FROM rule_assignments)),
fm AS (
  -- lowest-id rule whose lower-cased pattern is a literal substring of the lower-cased description
  SELECT p.id AS transaction_id, r.category, row_number() OVER (PARTITION BY p.id ORDER BY r.id) AS rn
  FROM pend p JOIN expense_rules r ON contains(lower(coalesce(p.description, '')), lower(r.description_pattern))
)
SELECT transaction_id, category FROM fm WHERE rn = 1
