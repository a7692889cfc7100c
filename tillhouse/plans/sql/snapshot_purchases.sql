SELECT * EXCLUDE (msg_time, msg_partition, msg_offset, versions), msg_time AS written_at, versions
FROM ${latest_purchases}
