WITH RECURSIVE bought AS (
    SELECT DISTINCT customer_id, product_category
    FROM stored_purchases SEMI JOIN category_rules USING (product_category)
),
subsets (customer_id, members) AS (
    SELECT customer_id, [product_category] FROM bought
    UNION ALL
    SELECT customer_id, list_append(members, product_category)
    FROM subsets JOIN bought USING (customer_id)
    WHERE product_category > members[-1]
)
SELECT
    array_to_string(members, ' | ') AS categories,
    len(members)::INTEGER AS set_size,
    count(*) AS customers,
    count(*) / (SELECT count(DISTINCT customer_id) FROM bought) AS support
FROM subsets
GROUP BY members
HAVING count(*) * 10 >= (SELECT count(DISTINCT customer_id) FROM bought)
