-- The by-date copy of the stored purchases.
SELECT
    strftime(timezone('UTC', purchase_date), '%Y-%m-%d') AS date_bucket,
    purchase_date AS purchase_time,
    purchase_id, customer_id, product_name, product_category,
    product_price, quantity, total_amount, payment_method, store_location
FROM stored_purchases
WHERE purchase_date IS NOT NULL AND purchase_id <> ''
QUALIFY customer_id = max(customer_id) OVER (PARTITION BY purchase_date, purchase_id)
