SELECT
    product_category,
    row_number() OVER (
        PARTITION BY product_category ORDER BY sum(amount) DESC, product
    )::INTEGER AS rank_no,
    product AS product_name,
    count(*) AS purchases,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT customer_id) AS buyers,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, trim(product_name, ' ') AS product FROM ${dated_purchases})
WHERE product <> ''
GROUP BY product_category, product
QUALIFY rank_no <= 10
