SELECT
    grouping(purchase_month, product_category, store_location, payment_method)::INTEGER
        AS rolled_up,
    purchase_month, product_category, store_location, payment_method,
    count(*) AS purchases,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    sum(amount)::DECIMAL(20, 2) AS revenue,
    coalesce(sum(discount_amount), 0)::DECIMAL(20, 2) AS discounts,
    coalesce(sum(tax_amount), 0)::DECIMAL(20, 2) AS taxes
FROM ${dated_purchases}
GROUP BY CUBE (purchase_month, product_category, store_location, payment_method)
HAVING count(*) > 0
