WITH categories AS (
    SELECT product_category AS label, count(*) AS purchases, sum(amount) AS revenue
    FROM ${dated_purchases}
    GROUP BY ALL
),
overall AS (
    SELECT sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue
    FROM categories
    HAVING count(*) > 0
),
entries (section, label, rank_no, figure) AS (
    SELECT
        'top_categories_by_revenue', label,
        row_number() OVER (ORDER BY revenue DESC, label NULLS LAST), revenue
    FROM categories
    UNION ALL SELECT 'category_revenue', label, NULL, revenue FROM categories
    UNION ALL SELECT 'category_distribution', label, NULL, purchases FROM categories
    UNION ALL SELECT 'total_purchases', NULL, NULL, purchases FROM overall
    UNION ALL SELECT 'total_revenue', NULL, NULL, revenue FROM overall
    UNION ALL
    SELECT 'average_order_value', NULL, NULL, round(revenue * 100 / purchases)::BIGINT * 0.01
    FROM overall
    UNION ALL
    SELECT 'payment_method_distribution', payment_method, NULL, count(*)
    FROM stored_purchases
    GROUP BY payment_method
)
SELECT section, label, rank_no::INTEGER AS rank_no, figure::DECIMAL(20, 2) AS figure FROM entries
