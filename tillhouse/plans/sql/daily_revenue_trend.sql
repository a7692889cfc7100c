WITH daily AS (
    SELECT
        product_category, purchase_day,
        count(*) AS purchases,
        sum(amount)::DECIMAL(20, 2) AS revenue
    FROM ${dated_purchases}
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.*,
    sum(if(other.purchase_day > today.purchase_day - 7, other.revenue, 0))::DECIMAL(20, 2)
        AS revenue_7d,
    sum(if(other.purchase_day = today.purchase_day - 7, other.revenue, 0))::DECIMAL(20, 2)
        AS revenue_week_ago
FROM daily AS today
JOIN daily AS other
    ON other.product_category IS NOT DISTINCT FROM today.product_category
    AND other.purchase_day BETWEEN today.purchase_day - 7 AND today.purchase_day
GROUP BY ALL
