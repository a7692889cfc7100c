-- Each message that writes to the purchases table, once.
SELECT DISTINCT * FROM ${purchase_records} WHERE customer_id <> '' AND purchase_id <> ''
