SELECT 'card' AS kind, account_id, date, CAST(NULL AS BIGINT) AS ref_id, total_diff AS diff FROM card_days WHERE needs_review
UNION ALL
SELECT 'cash', account_id, deposit_date, deposit_id, diff FROM deposit_breakdown_rows WHERE needs_review
