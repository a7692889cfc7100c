SELECT * FROM stored_purchases
