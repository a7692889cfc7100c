-- The stored customers after all customer messages.
WITH latest AS (SELECT * EXCLUDE (msg_time, msg_partition, msg_offset) FROM ${latest_customers})
SELECT *, 'replaced' AS outcome FROM latest SEMI JOIN stored_customers USING (customer_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome FROM latest ANTI JOIN stored_customers USING (customer_id)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM stored_customers ANTI JOIN latest USING (customer_id)
