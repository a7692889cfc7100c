WITH targets AS (
    SELECT
        event_type, event_timestamp, event_id, processed,
        try_cast(event_data AS JSON) AS payload,
        payload ->> '$.customer_id' AS buyer,
        CASE WHEN event_type = 'purchase_made' THEN payload ->> '$.purchase_id' END AS sale,
        (buyer <> '' AND (event_type = 'customer_created' OR sale <> '')) IS TRUE AS usable,
        row_number() OVER (
            PARTITION BY event_type, buyer, sale ORDER BY event_timestamp DESC, event_id DESC
        ) AS age
    FROM stored_events
    WHERE event_type IN ('customer_created', 'purchase_made')
),
held AS (
    SELECT customer_id, purchase_id FROM stored_purchases
    UNION ALL
    SELECT customer_id, NULL FROM stored_customers
)
SELECT
    event_type, event_timestamp, event_id,
    CASE
        WHEN NOT usable THEN 'rejected'
        WHEN age > 1 THEN 'superseded'
        WHEN held.customer_id IS NOT NULL THEN 'replaced'
        ELSE 'inserted'
    END AS outcome,
    CASE WHEN usable THEN buyer END AS customer_id,
    CASE WHEN usable THEN sale END AS purchase_id
FROM targets
LEFT JOIN held ON held.customer_id = buyer AND held.purchase_id IS NOT DISTINCT FROM sale
WHERE processed IS NOT TRUE
