-- The by-category copy of the stored purchases.
SELECT
    product_category, purchase_date, purchase_id, customer_id, product_name,
    product_price, quantity, total_amount, payment_method, store_location
FROM stored_purchases
WHERE product_category <> '' AND purchase_date IS NOT NULL AND purchase_id <> ''
QUALIFY customer_id = max(customer_id) OVER (
    PARTITION BY product_category, purchase_date, purchase_id
)
