SELECT * FROM terminal_trace
