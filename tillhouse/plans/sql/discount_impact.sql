SELECT
    product_category,
    CASE
        WHEN (subtotal > 0 AND discount_amount >= 0) IS NOT TRUE THEN 'unknown'
        WHEN discount_amount = 0 THEN 'none'
        WHEN discount_amount * 10 <= subtotal THEN 'up_to_10'
        WHEN discount_amount * 4 <= subtotal THEN 'up_to_25'
        ELSE 'over_25'
    END AS discount_band,
    count(*) AS purchases,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(discount_amount), 0)::DECIMAL(20, 2) AS discounts,
    sum(amount)::DECIMAL(20, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS purchase_share
FROM (SELECT *, product_price::DECIMAL(24, 2) * quantity AS subtotal FROM ${dated_purchases})
GROUP BY 1, 2
