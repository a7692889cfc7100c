WITH fields AS (
    SELECT topic, msg_time, payload, unnest(json_keys(payload)) AS field_name
    FROM (SELECT DISTINCT * FROM ${envelopes})
)
SELECT
    topic,
    field_name,
    CASE json_type(payload, '$."' || field_name || '"')
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    count(*) AS messages,
    min(msg_time) AS first_seen,
    max(msg_time) AS last_seen,
    CASE topic
        WHEN 'customers' THEN field_name IN (SELECT column_name FROM (DESCRIBE stored_customers))
        ELSE field_name IN (SELECT column_name FROM (DESCRIBE stored_purchases))
    END AS in_schema
FROM fields
GROUP BY 1, 2, 3
