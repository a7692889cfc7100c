WITH messages AS (
    SELECT DISTINCT
        topic, msg_partition, msg_offset, msg_time,
        (payload ->> if(topic = 'customers', 'customer_id', 'purchase_id')) IS NOT NULL AS accepted
    FROM ${envelopes}
)
SELECT
    count(*) FILTER (accepted AND topic = 'customers') AS customers_sent,
    count(*) FILTER (accepted AND topic = 'purchases') AS purchases_sent,
    count(*) FILTER (NOT accepted) AS errors,
    coalesce((epoch_us(max(msg_time)) - epoch_us(min(msg_time))) / 60e6, 0) AS duration_minutes,
    coalesce(customers_sent / nullif(duration_minutes, 0), 0) AS customers_per_minute,
    coalesce(purchases_sent / nullif(duration_minutes, 0), 0) AS purchases_per_minute
FROM messages
