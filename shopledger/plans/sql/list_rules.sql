SELECT row_number() OVER (ORDER BY lower(category) COLLATE "C" ASC NULLS FIRST, lower(description_pattern) COLLATE "C", id) AS position,
       id, description_pattern, category, priority
FROM expense_rules
