SELECT * FROM current_sales
