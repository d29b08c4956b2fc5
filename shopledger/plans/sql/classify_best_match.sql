SELECT * FROM best_match
