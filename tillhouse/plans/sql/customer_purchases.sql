WITH numbered AS (
    SELECT row_number() OVER (PARTITION BY customer_id ORDER BY purchase_id DESC) AS row_no, *
    FROM stored_purchases
)
SELECT request_id, numbered.*
FROM lookup_requests JOIN numbered ON lookup_value = customer_id
WHERE request_kind = 'purchases' AND (row_limit IS NULL OR row_no <= row_limit)
