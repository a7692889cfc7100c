SELECT DISTINCT * EXCLUDE (msg_time, msg_partition, msg_offset)
FROM ${purchase_records}
WHERE purchase_id IS NOT NULL
