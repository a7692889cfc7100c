SELECT row_number() OVER (ORDER BY purchase_time DESC, purchase_id) AS row_no, *
FROM ${by_date_copy}
WHERE purchase_time >= TIMESTAMPTZ '2024-11-25 12:00:00Z'
    AND purchase_time < TIMESTAMPTZ '2024-12-09 06:00:00Z'
