SELECT * FROM current_bank
