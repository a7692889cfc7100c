-- The latest message of each customer.
SELECT *
FROM ${customer_records}
WHERE customer_id <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
