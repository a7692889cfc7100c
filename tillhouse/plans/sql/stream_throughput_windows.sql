SELECT
    topic,
    timezone('UTC', date_trunc('minute', timezone('UTC', msg_time))) AS window_start,
    count(*) AS deliveries,
    count(payload ->> if(topic = 'customers', 'customer_id', 'purchase_id')) AS accepted,
    deliveries - accepted AS rejected,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM ${envelopes}
GROUP BY 1, 2
