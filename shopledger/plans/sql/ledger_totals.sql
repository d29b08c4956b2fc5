SELECT account_id, sum(sales_total) AS total_sales, sum(bank_deposit) AS total_credits, sum(diff_total) AS total_diff
FROM ledger_rows GROUP BY account_id
