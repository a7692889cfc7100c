SELECT * EXCLUDE (msg_time, msg_partition, msg_offset) FROM ${latest_customers}
