-- The customer summary of the caller's table `sales`, whose rows carry a `last_updated`.
SELECT
    customer_id,
    count(*)::INTEGER AS total_purchases,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_spent,
    (round(total_spent * 100 / total_purchases) / 100)::DECIMAL(10, 2) AS average_order_value,
    min(purchase_date) AS first_purchase_date,
    max(purchase_date) AS last_purchase_date,
    first(product_category ORDER BY in_category DESC, product_category) AS favorite_category,
    first(payment_method ORDER BY with_method DESC, payment_method) AS preferred_payment_method,
    max(last_updated) AS last_updated
FROM (
    SELECT
        *,
        count(product_category) OVER (PARTITION BY customer_id, product_category) AS in_category,
        count(payment_method) OVER (PARTITION BY customer_id, payment_method) AS with_method
    FROM sales
)
GROUP BY customer_id
