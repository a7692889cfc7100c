-- The latest message of each purchase, with the number of its writes.
SELECT *, count(*) OVER (PARTITION BY customer_id, purchase_id) AS versions
FROM ${purchase_writes}
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id, purchase_id
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
