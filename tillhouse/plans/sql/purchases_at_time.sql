SELECT * FROM stored_purchases WHERE purchase_date = TIMESTAMPTZ '2024-11-29 09:00:00Z'
