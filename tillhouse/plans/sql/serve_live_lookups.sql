WITH people AS (SELECT customer_id, email, city, updated_at FROM ${merged_customers}),
matches AS (
    SELECT 'customer' AS request_kind, customer_id AS lookup_value, 1::BIGINT AS row_no, *
    FROM people
    UNION ALL BY NAME
    SELECT
        'email' AS request_kind,
        email AS lookup_value,
        row_number() OVER (PARTITION BY email ORDER BY customer_id) AS row_no,
        *
    FROM people
    UNION ALL BY NAME
    SELECT
        'purchases' AS request_kind,
        customer_id AS lookup_value,
        row_number() OVER (PARTITION BY customer_id ORDER BY purchase_id DESC) AS row_no,
        customer_id,
        purchase_id,
        product_category,
        purchase_date,
        total_amount
    FROM ${merged_purchases}
)
SELECT request_id, matches.* EXCLUDE (request_kind, lookup_value)
FROM lookup_requests JOIN matches USING (request_kind, lookup_value)
WHERE request_kind <> 'purchases' OR row_limit IS NULL OR row_no <= row_limit
