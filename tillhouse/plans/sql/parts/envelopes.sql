-- Every delivery on both topics, with its envelope and payload where these are JSON objects.
WITH deliveries AS (
    SELECT 'customers' AS topic, * FROM customer_messages
    UNION ALL BY NAME
    SELECT 'purchases' AS topic, * FROM purchase_messages
),
documents AS (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS document FROM deliveries
)
SELECT
    * EXCLUDE (document),
    CASE WHEN json_type(document) = 'OBJECT' THEN document END AS envelope,
    CASE WHEN json_type(document, '$.data') = 'OBJECT' THEN document -> '$.data' END AS payload
FROM documents
