-- The stored purchases after all purchase messages.
WITH latest AS (
    SELECT * EXCLUDE (msg_time, msg_partition, msg_offset, versions) FROM ${latest_purchases}
)
SELECT *, 'replaced' AS outcome
FROM latest SEMI JOIN stored_purchases USING (customer_id, purchase_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS outcome
FROM latest ANTI JOIN stored_purchases USING (customer_id, purchase_id)
UNION ALL BY NAME
SELECT *, 'kept' AS outcome
FROM stored_purchases ANTI JOIN latest USING (customer_id, purchase_id)
