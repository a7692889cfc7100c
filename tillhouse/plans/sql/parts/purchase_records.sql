-- The record of every delivery on the purchase topic; all null without a payload.
SELECT msg_partition, msg_offset, msg_time, fields.*
FROM (SELECT * FROM ${envelopes} WHERE topic = 'purchases'), LATERAL ${purchase_fields} AS fields
