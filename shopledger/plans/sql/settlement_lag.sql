, shop_numbers AS (
  SELECT DISTINCT shop_id, regexp_replace(terminal, '^0+(.)', '\1') AS number
  FROM (SELECT shop_id, unnest(terminals) AS terminal FROM shops)
),
card_sales AS (
  SELECT s.id, s.account_id, s.sale_date,
         CASE WHEN count(t.terminal_row_id) > 0 AND count(t.terminal_row_id) = count(t.credited_date)
              THEN max(t.credited_date) END AS settled_on
  FROM current_sales s
  LEFT JOIN (SELECT * FROM shop_numbers n JOIN terminal_trace r ON regexp_replace(r.tpa_number, '^0+(.)', '\1') = n.number) t
    ON t.shop_id = s.shop_id AND t.account_id = s.account_id AND t.date = s.sale_date
  WHERE contains(lower(strip_accents(s.payment_method)), 'cartao debito')
  GROUP BY ALL
)
SELECT account_id, strftime(sale_date, '%Y-%m') AS month, count(*) AS sales, count(settled_on) AS settled_sales,
       avg(settled_on - sale_date) AS avg_days, max(settled_on - sale_date) AS max_days
FROM card_sales GROUP BY ALL
