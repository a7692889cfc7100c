-- The typed purchase in the JSON column `payload`; to be joined laterally.
SELECT
    payload ->> 'customer_id' AS customer_id,
    payload ->> 'purchase_id' AS purchase_id,
    payload ->> 'product_name' AS product_name,
    payload ->> 'product_category' AS product_category,
    try_cast(payload ->> 'product_price' AS DECIMAL(10, 2)) AS product_price,
    CASE
        WHEN json_type(payload, '$.quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(payload ->> 'quantity' AS INTEGER)
    END AS quantity,
    try_cast(payload ->> 'total_amount' AS DECIMAL(10, 2)) AS total_amount,
    instants[1] AS purchase_date,
    payload ->> 'payment_method' AS payment_method,
    payload ->> 'store_location' AS store_location,
    try_cast(payload ->> 'discount_amount' AS DECIMAL(10, 2)) AS discount_amount,
    try_cast(payload ->> 'tax_amount' AS DECIMAL(10, 2)) AS tax_amount,
    instants[2] AS created_at
FROM
    (SELECT payload ->> ['purchase_date', 'created_at'] AS time_texts),
    LATERAL ${instants}
