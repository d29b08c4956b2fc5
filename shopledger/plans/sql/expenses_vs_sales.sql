, e AS (SELECT account_id, date_trunc('month', transaction_date)::DATE AS period, sum(abs(amount)) AS expenses
        FROM all_matches WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL),
s AS (SELECT account_id, date_trunc('month', sale_date)::DATE AS period, sum(amount) AS sales
      FROM current_sales WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2025-12-31' GROUP BY ALL)
SELECT coalesce(e.account_id, s.account_id) AS account_id, coalesce(e.period, s.period) AS period,
       coalesce(e.expenses, 0) AS expenses, coalesce(s.sales, 0) AS sales,
       coalesce(s.sales, 0) - coalesce(e.expenses, 0) AS net
FROM e FULL OUTER JOIN s ON e.account_id = s.account_id AND e.period = s.period
