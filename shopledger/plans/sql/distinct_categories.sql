SELECT row_number() OVER (ORDER BY category COLLATE "C") AS position, category
FROM (SELECT DISTINCT category FROM expense_rules WHERE category IS NOT NULL)
