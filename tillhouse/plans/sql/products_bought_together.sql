WITH items AS (
    SELECT DISTINCT (customer_id, store_location, purchase_date) AS basket, product_name
    FROM stored_purchases
    WHERE store_location IS NOT NULL AND purchase_date IS NOT NULL AND product_name IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets FROM items)
SELECT
    a.product_name AS product_a,
    b.product_name AS product_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted AS a
JOIN counted AS b ON a.basket = b.basket AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING count(*) >= 2
