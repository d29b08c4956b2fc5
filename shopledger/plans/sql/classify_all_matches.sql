SELECT * FROM all_matches
