SELECT DISTINCT msg_partition, msg_offset, msg_time, msg_key, msg_value
FROM purchase_messages AS message
WHERE msg_offset >= (
    SELECT min(msg_offset)
    FROM purchase_messages
    WHERE msg_partition = message.msg_partition AND msg_time >= TIMESTAMPTZ '2025-01-08 00:00:00Z'
)
