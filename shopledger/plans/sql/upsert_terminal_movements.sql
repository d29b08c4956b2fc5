SELECT * FROM current_terminal
