SELECT * FROM ${purchase_records} WHERE purchase_id IS NOT NULL
