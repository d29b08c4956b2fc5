, words AS (
  SELECT account_id, amount,
         unnest(list_distinct(list_filter(string_split_regex(lower(strip_accents(description)), '[^a-z]+'), lambda w: length(w) >= 3))) AS word
  FROM best_match WHERE category = 'Unclassified'
),
agg AS (SELECT account_id, word, count(*) AS debits, sum(abs(amount)) AS total FROM words GROUP BY ALL),
ranked AS (
  SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY debits DESC, total DESC, word COLLATE "C") AS rank,
         word, debits, total
  FROM agg
)
SELECT * FROM ranked WHERE rank <= 20
