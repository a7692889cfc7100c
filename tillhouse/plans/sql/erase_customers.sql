WITH erased AS (SELECT lookup_value FROM lookup_requests WHERE request_kind = 'erase'),
held (table_name, customer_id, named_in_payload) AS (
    SELECT 'streaming_events', customer_id, try_cast(event_data AS JSON) ->> '$.customer_id'
    FROM stored_events
    UNION ALL SELECT 'customers', customer_id, NULL FROM stored_customers
    UNION ALL SELECT 'purchases', customer_id, NULL FROM stored_purchases
    UNION ALL SELECT 'purchases_by_date', customer_id, NULL FROM ${by_date_copy}
    UNION ALL SELECT 'purchases_by_category', customer_id, NULL FROM ${by_category_copy}
)
SELECT
    table_name,
    count(*) AS rows_before,
    count(*) FILTER (
        customer_id IN (FROM erased) OR named_in_payload IN (FROM erased)
    ) AS rows_removed,
    count(*) FILTER (
        (customer_id IN (FROM erased) OR named_in_payload IN (FROM erased)) IS NOT TRUE
    ) AS rows_after
FROM held
GROUP BY table_name
