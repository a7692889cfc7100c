-- The record of every delivery on the customer topic; all null without a payload.
SELECT msg_partition, msg_offset, msg_time, fields.*
FROM (SELECT * FROM ${envelopes} WHERE topic = 'customers'), LATERAL ${customer_fields} AS fields
