, defaults AS (
  SELECT * FROM (VALUES (0, 'PADARIA', 'Compras'), (1, 'VIGIA', 'Alarme'), (2, 'VIGIA', 'Alarme'),
                        (3, 'NORTEVOLT', 'Energia'), (4, 'MINIMERCADO', 'Compras')) t(pos, pattern, category)
),
per_pattern AS (SELECT pattern, min(pos) AS first_pos, arg_max(category, pos) AS category FROM defaults GROUP BY pattern),
updated AS (
  SELECT r.id, r.description_pattern, CASE WHEN p.pattern IS NOT NULL THEN p.category ELSE r.category END AS category, r.priority
  FROM expense_rules r LEFT JOIN per_pattern p ON p.pattern = r.description_pattern
),
added AS (
  SELECT pattern, category, row_number() OVER (ORDER BY first_pos) AS n FROM per_pattern
  WHERE pattern NOT IN (SELECT description_pattern FROM expense_rules)
)
SELECT * FROM updated
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM expense_rules) + n, pattern, category, CAST(NULL AS INTEGER) FROM added
