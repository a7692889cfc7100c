WITH messages AS (
    SELECT
        topic, msg_partition, msg_offset,
        count(*) AS deliveries,
        msg_offset - lag(msg_offset) OVER in_line AS step,
        msg_time < lag(msg_time) OVER in_line AS goes_back
    FROM ${envelopes}
    GROUP BY topic, msg_partition, msg_offset, msg_time
    WINDOW in_line AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT
    topic, msg_partition,
    sum(deliveries)::BIGINT AS deliveries,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (step > 1) AS gaps,
    count(*) FILTER (goes_back) AS out_of_order
FROM messages
GROUP BY ALL
