SELECT row_number() OVER (ORDER BY purchase_date DESC, purchase_id) AS row_no, *
FROM ${by_category_copy}
WHERE product_category = 'House & Yard'
    AND purchase_date >= TIMESTAMPTZ '2024-03-01 00:00:00Z'
    AND purchase_date < TIMESTAMPTZ '2024-09-01 00:00:00Z'
