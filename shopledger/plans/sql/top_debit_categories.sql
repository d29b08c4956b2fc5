, t AS (SELECT account_id, category, sum(amount) AS total FROM classified GROUP BY ALL)
SELECT account_id, rank, category, total FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY abs(total) DESC, category ASC NULLS LAST) AS rank FROM t
) WHERE rank <= 10
