SELECT * FROM nearest_fee
