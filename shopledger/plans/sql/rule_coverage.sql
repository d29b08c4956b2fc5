, winners AS (
  SELECT m.id AS debit_id, m.rule_id, d.amount,
         row_number() OVER (PARTITION BY m.id ORDER BY m.priority ASC NULLS FIRST, m.plen DESC, m.rule_id) AS rn
  FROM rule_match m JOIN debits d ON d.id = m.id
),
counts AS (SELECT rule_id, count(*) AS debits, sum(abs(amount)) AS total FROM winners WHERE rn = 1 GROUP BY rule_id)
SELECT r.id, r.description_pattern, r.category, r.priority, coalesce(c.debits, 0) AS debits, coalesce(c.total, 0) AS total
FROM expense_rules r LEFT JOIN counts c ON c.rule_id = r.id
