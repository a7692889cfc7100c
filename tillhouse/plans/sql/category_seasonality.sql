WITH used AS (
    SELECT product_category, month(purchase_day)::INTEGER AS month_no
    FROM ${dated_purchases} SEMI JOIN category_rules USING (product_category)
    WHERE purchase_date IS NOT NULL
),
grid AS (
    SELECT
        product_category,
        generate_subscripts(month_weights, 1)::INTEGER AS month_no,
        unnest(month_weights) AS weight
    FROM category_rules
),
cells AS (
    SELECT grid.*, count(used.month_no) AS purchases
    FROM grid LEFT JOIN used USING (product_category, month_no)
    WHERE grid.month_no IN (SELECT month_no FROM used)
    GROUP BY ALL
)
SELECT
    product_category, month_no, purchases,
    purchases / sum(purchases) OVER (PARTITION BY month_no) AS observed_share,
    weight / sum(weight) OVER (PARTITION BY month_no) AS expected_share,
    observed_share * sum(purchases) OVER ()
        / nullif(sum(purchases) OVER (PARTITION BY product_category), 0) AS seasonal_index
FROM cells
