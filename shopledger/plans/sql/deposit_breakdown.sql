SELECT * FROM deposit_breakdown_rows
