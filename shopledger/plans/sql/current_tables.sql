-- Current tables: the append logs merged to one row per natural key.
bank_keyed AS (
  SELECT *, lower(strip_accents(trim(description))) AS k FROM bank_movements
),
bank_first AS (
  SELECT * FROM bank_keyed
  QUALIFY row_number() OVER (PARTITION BY account_id, transaction_date, amount, k ORDER BY id) = 1
),
bank_last AS (
  SELECT * FROM bank_keyed
  QUALIFY row_number() OVER (PARTITION BY account_id, transaction_date, amount, k ORDER BY id DESC) = 1
),
current_bank AS (
  SELECT f.id, f.account_id, f.movement_date, f.transaction_date, l.description, f.amount,
         l.transaction_type, l.source_file, l.loaded_at
  FROM bank_first f JOIN bank_last l
    ON f.account_id = l.account_id AND f.transaction_date IS NOT DISTINCT FROM l.transaction_date
   AND f.amount = l.amount AND f.k = l.k
),
sales_keyed AS (
  SELECT *, lower(strip_accents(trim(payment_method))) AS k FROM till_sales
),
sales_first AS (
  SELECT * FROM sales_keyed
  QUALIFY row_number() OVER (PARTITION BY shop_id, sale_date, k ORDER BY id) = 1
),
sales_last AS (
  SELECT * FROM sales_keyed
  QUALIFY row_number() OVER (PARTITION BY shop_id, sale_date, k ORDER BY id DESC) = 1
),
current_sales AS (
  SELECT f.id, f.account_id, f.shop_id, f.sale_date, f.payment_method, l.amount,
         f.description, f.source_file, f.loaded_at
  FROM sales_first f JOIN sales_last l ON f.shop_id = l.shop_id AND f.sale_date = l.sale_date AND f.k = l.k
),
term_first AS (
  SELECT * FROM terminal_movements
  QUALIFY row_number() OVER (PARTITION BY account_id, data, tpa_number ORDER BY id) = 1
),
term_last AS (
  SELECT * FROM terminal_movements
  QUALIFY row_number() OVER (PARTITION BY account_id, data, tpa_number ORDER BY id DESC) = 1
),
current_terminal AS (
  SELECT f.id, f.account_id, f.data, f.tpa_number, l.montante, l.dc, l.tsc, l.montante_liquido,
         f.source_file, f.loaded_at
  FROM term_first f JOIN term_last l ON f.account_id = l.account_id AND f.data = l.data AND f.tpa_number = l.tpa_number
),
debits AS (
  SELECT * FROM current_bank WHERE transaction_type = 'debit'
),
rule_match AS (
  -- every (debit, rule) pair whose folded LIKE pattern occurs in the folded description
  SELECT d.id, r.id AS rule_id, r.category, r.priority, octet_length(encode(r.description_pattern)) AS plen
  FROM debits d JOIN expense_rules r
    ON lower(strip_accents(d.description)) LIKE
       '%' || replace(lower(strip_accents(r.description_pattern)), '\', '\\') || '%' ESCAPE '\'
),
best_match AS (
  SELECT d.id, d.account_id, d.transaction_date, d.description, d.amount,
         coalesce((SELECT m.category FROM rule_match m WHERE m.id = d.id
                   ORDER BY m.priority ASC NULLS FIRST, m.plen DESC, m.rule_id LIMIT 1), 'Unclassified') AS category
  FROM debits d
),
all_matches AS (
  SELECT d.id, m.rule_id, d.account_id, d.transaction_date, d.amount, coalesce(m.category, 'Unclassified') AS category
  FROM debits d LEFT JOIN rule_match m ON m.id = d.id
),
classified AS (
  SELECT a.transaction_id, b.account_id, b.transaction_date, b.description, b.amount, a.category
  FROM rule_assignments a JOIN current_bank b ON a.transaction_id = b.id
),
exact_deposits AS (
  SELECT id AS deposit_id, account_id, transaction_date AS deposit_date, amount
  FROM current_bank
  WHERE transaction_type = 'credit' AND upper(trim(description)) = 'DEPOSITO' AND transaction_date IS NOT NULL
),
deposit_prev AS (
  SELECT account_id, deposit_date, lag(deposit_date) OVER (PARTITION BY account_id ORDER BY deposit_date) AS previous_deposit_date
  FROM (SELECT DISTINCT account_id, deposit_date FROM exact_deposits)
),
terminal_fees AS (
  SELECT account_id, data AS date, sum(coalesce(tsc, 0)) AS tsc FROM current_terminal GROUP BY ALL
),
l_accts AS (SELECT account_id FROM current_sales UNION SELECT account_id FROM current_bank),
l_days AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date),
l_sales AS (
  SELECT account_id, sale_date AS date,
         coalesce(sum(amount) FILTER (WHERE payment_method = 'Cartão Débito'), 0) AS sales_card,
         coalesce(sum(amount) FILTER (WHERE payment_method = 'Dinheiro'), 0) AS sales_cash
  FROM current_sales WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
l_credits AS (
  SELECT account_id, movement_date AS date,
         coalesce(sum(amount) FILTER (WHERE contains(description, 'POS VENDAS')), 0) AS bank_pos,
         coalesce(sum(amount) FILTER (WHERE contains(description, 'DEPOSITO')), 0) AS bank_deposit
  FROM current_bank WHERE transaction_type = 'credit' AND movement_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
  GROUP BY ALL
),
l_fees AS (
  SELECT account_id, data AS date, sum(coalesce(tsc, 0)) AS tsc FROM current_terminal
  WHERE data BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
l_prev AS (
  SELECT a.account_id,
         coalesce((SELECT max(movement_date) FROM current_bank b WHERE b.account_id = a.account_id
                   AND b.transaction_type = 'credit' AND contains(b.description, 'DEPOSITO')
                   AND b.movement_date < DATE '2022-01-01'), DATE '1900-01-01') AS pdate
  FROM l_accts a
),
l_opening AS (
  SELECT p.account_id, p.pdate,
         coalesce((SELECT sum(amount) FROM current_sales s WHERE s.account_id = p.account_id AND s.payment_method = 'Dinheiro'
                   AND s.sale_date >= p.pdate AND s.sale_date < DATE '2022-01-01'), 0) AS cash0
  FROM l_prev p
),
l_grid AS (
  SELECT a.account_id, d.date, coalesce(ds.sales_card, 0) AS sales_card, coalesce(ds.sales_cash, 0) AS sales_cash,
         coalesce(dc.bank_pos, 0) AS bank_pos, coalesce(dc.bank_deposit, 0) AS bank_deposit,
         coalesce(f.tsc, 0) AS tsc, o.cash0, o.pdate
  FROM l_accts a CROSS JOIN l_days d
  LEFT JOIN l_sales ds ON ds.account_id = a.account_id AND ds.date = d.date
  LEFT JOIN l_credits dc ON dc.account_id = a.account_id AND dc.date = d.date
  LEFT JOIN l_fees f ON f.account_id = a.account_id AND f.date = d.date
  JOIN l_opening o ON o.account_id = a.account_id
),
l_cash AS (
  -- C(d): opening cash plus the cash sold on range days before d
  SELECT *, cash0 + coalesce(sum(sales_cash) OVER (PARTITION BY account_id ORDER BY date
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cd
  FROM l_grid
),
l_prev_dep AS (
  SELECT x.*,
         (SELECT max(y.date) FROM l_cash y WHERE y.account_id = x.account_id AND y.bank_deposit > 0 AND y.date < x.date) AS p
  FROM l_cash x
),
l_cycle AS (
  SELECT q.*,
         CASE WHEN bank_deposit > 0
              THEN cd - coalesce((SELECT z.cd FROM l_cash z WHERE z.account_id = q.account_id AND z.date = q.p), 0) END
           AS cash_before_deposit
  FROM l_prev_dep q
),
l_diffs AS (
  SELECT *, bank_pos - sales_card AS diff_card,
         CASE WHEN bank_deposit > 0 THEN bank_deposit - cash_before_deposit END AS diff_cash
  FROM l_cycle
),
ledger_rows AS (
  SELECT account_id, date, strftime(date, '%a') AS day_name, sales_card, sales_cash, sales_card + sales_cash AS sales_total,
         bank_pos, tsc, bank_deposit, diff_card, diff_cash, diff_card + coalesce(diff_cash, 0) AS diff_total,
         sum(diff_card) OVER w AS card_balance, sum(coalesce(diff_cash, 0)) OVER w AS cash_balance,
         cash_before_deposit, sum(diff_card) OVER w + tsc AS card_balance_with_fee,
         CASE WHEN date = DATE '2022-01-01'
              THEN 'Inclui dinheiro desde depósito anterior (' || strftime(pdate, '%Y-%m-%d') || ')' END AS deposit_note
  FROM l_diffs WINDOW w AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
shop_terminals AS (
  SELECT DISTINCT account_id, unnest(terminals) AS terminal FROM shops
),
terminal_pos AS (
  -- bank rows whose description holds '00' + a terminal of the account's shops + ' POS'
  SELECT b.* FROM current_bank b
  WHERE EXISTS (SELECT 1 FROM shop_terminals t
                WHERE t.account_id = b.account_id AND contains(b.description, '00' || t.terminal || ' POS'))
),
fee_candidates AS (
  SELECT p.id AS bank_id, t.tsc,
         row_number() OVER (PARTITION BY p.id ORDER BY abs(t.montante_liquido - p.amount), t.id) AS rn
  FROM terminal_pos p JOIN current_terminal t
    ON t.account_id = p.account_id AND t.data = p.transaction_date AND t.montante_liquido IS NOT NULL
),
nearest_fee AS (
  SELECT p.id AS bank_id, p.account_id, p.transaction_date AS date, p.description, p.amount,
         coalesce(c.tsc, 0) AS tsc, p.transaction_date AS credited_date
  FROM terminal_pos p LEFT JOIN fee_candidates c ON c.bank_id = p.id AND c.rn = 1
),
card_days AS (
  SELECT coalesce(s.account_id, m.account_id) AS account_id, coalesce(s.date, m.date) AS date,
         coalesce(s.total_sales, 0) AS total_sales, coalesce(m.total_credits, 0) AS total_credits,
         coalesce(m.total_tsc, 0) AS total_tsc,
         coalesce(s.total_sales, 0) - coalesce(m.total_credits, 0) AS total_diff,
         CASE WHEN coalesce(s.total_sales, 0) - coalesce(m.total_credits, 0) >= 0 THEN 'positive' ELSE 'negative' END AS diff_class,
         abs(coalesce(s.total_sales, 0) - coalesce(m.total_credits, 0)) > 50 AS needs_review
  FROM (SELECT account_id, sale_date AS date, sum(amount) AS total_sales FROM current_sales
        WHERE contains(lower(strip_accents(payment_method)), 'cartao debito') GROUP BY ALL) s
  FULL OUTER JOIN (SELECT account_id, date, sum(amount) AS total_credits, sum(tsc) AS total_tsc FROM nearest_fee GROUP BY ALL) m
    ON s.account_id = m.account_id AND s.date = m.date
),
deposit_cash AS (
  SELECT d.deposit_id, sum(s.amount) AS total_cash
  FROM exact_deposits d JOIN deposit_prev p USING (account_id, deposit_date)
  JOIN current_sales s ON s.account_id = d.account_id AND s.payment_method = 'Dinheiro'
   AND s.sale_date < d.deposit_date AND (p.previous_deposit_date IS NULL OR s.sale_date >= p.previous_deposit_date)
  GROUP BY d.deposit_id
),
deposit_rows AS (
  SELECT d.deposit_id, d.account_id, d.deposit_date, p.previous_deposit_date, d.amount AS deposit_amount,
         coalesce(f.tsc, 0) AS total_tsc, coalesce(c.total_cash, 0) AS total_cash,
         coalesce((SELECT sum(amount) FROM current_sales s WHERE s.account_id = d.account_id
                   AND s.sale_date >= DATE '2022-01-01' AND s.sale_date <= d.deposit_date), 0) AS total_sales_amount,
         d.amount - coalesce(c.total_cash, 0) AS diff
  FROM exact_deposits d JOIN deposit_prev p USING (account_id, deposit_date)
  LEFT JOIN terminal_fees f ON f.account_id = d.account_id AND f.date = d.deposit_date
  LEFT JOIN deposit_cash c ON c.deposit_id = d.deposit_id
),
deposit_breakdown_rows AS (
  SELECT *, CASE WHEN diff > 0 THEN 'positive' WHEN diff < 0 THEN 'negative' END AS diff_class,
         abs(diff) > 50 AS needs_review
  FROM deposit_rows
),
settlement_numbers AS (
  -- digit runs in the descriptions of card settlements, leading zeros ignored
  SELECT id, account_id, amount, transaction_date AS day,
         unnest(list_distinct(list_transform(regexp_extract_all(description, '[0-9]+'),
                                             lambda x: regexp_replace(x, '^0+(.)', '\1')))) AS number
  FROM current_bank
  WHERE transaction_type = 'credit' AND transaction_date IS NOT NULL AND contains(description, 'POS VENDAS')
),
settlement_fits AS (
  SELECT n.day, t.id AS terminal_row_id, t.data = max(t.data) OVER (PARTITION BY n.id) AS latest
  FROM settlement_numbers n JOIN current_terminal t
    ON t.account_id = n.account_id AND regexp_replace(t.tpa_number, '^0+(.)', '\1') = n.number
   AND n.amount IN (t.montante, t.montante_liquido) AND n.day >= t.data
),
terminal_trace AS (
  SELECT t.id AS terminal_row_id, t.account_id, t.data AS date, t.tpa_number, t.montante, t.montante_liquido,
         p.credited_date, p.credited_date - t.data AS days
  FROM current_terminal t
  LEFT JOIN (SELECT terminal_row_id, min(day) AS credited_date FROM settlement_fits WHERE latest GROUP BY ALL) p
    ON p.terminal_row_id = t.id
)
