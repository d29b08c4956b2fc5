SELECT * FROM card_days
