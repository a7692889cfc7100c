SELECT DISTINCT
    topic, msg_partition, msg_offset, msg_time,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty_value'
        WHEN envelope IS NULL THEN 'not_json_object'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN if(topic = 'customers', customer_id, purchase_id) IS NULL THEN 'missing_id'
        WHEN if(topic = 'customers', customer_id, purchase_id) = '' THEN 'empty_id'
        WHEN topic = 'customers' THEN NULL
        WHEN coalesce(customer_id, '') = '' THEN 'missing_customer'
        WHEN purchase_date IS NULL THEN 'missing_date'
        WHEN coalesce(product_category, '') = '' THEN 'missing_category'
    END AS reason,
    msg_key, msg_value
FROM ${envelopes}, LATERAL ${purchase_fields}
WHERE reason IS NOT NULL
