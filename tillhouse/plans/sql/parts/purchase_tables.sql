-- The latest message per key of each of the three purchase tables.
WITH records AS (SELECT * FROM ${purchase_records} WHERE purchase_id <> ''),
keyed AS (
    SELECT 'purchases' AS table_name, [customer_id] AS other_keys, *
    FROM records WHERE customer_id <> ''
    UNION ALL
    SELECT 'purchases_by_date', [purchase_date::VARCHAR], *
    FROM records WHERE purchase_date IS NOT NULL
    UNION ALL
    SELECT 'purchases_by_category', [product_category, purchase_date::VARCHAR], *
    FROM records WHERE purchase_date IS NOT NULL AND product_category <> ''
)
SELECT * EXCLUDE (other_keys, msg_time, msg_partition, msg_offset)
FROM keyed
QUALIFY 1 = row_number() OVER (
    PARTITION BY table_name, purchase_id, other_keys
    ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
)
