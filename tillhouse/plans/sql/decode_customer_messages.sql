SELECT * FROM ${customer_records} WHERE customer_id IS NOT NULL
