WITH monthly AS (
    SELECT
        purchase_month, store_location,
        count(*) AS purchases,
        sum(amount)::DECIMAL(20, 2) AS revenue,
        rank() OVER (PARTITION BY purchase_month ORDER BY revenue DESC)::INTEGER AS rank_no
    FROM ${dated_purchases}
    WHERE purchase_date IS NOT NULL AND store_location IS NOT NULL
    GROUP BY purchase_month, store_location
)
SELECT
    monthly.*,
    earlier.rank_no AS previous_rank,
    CASE
        WHEN earlier.revenue > 0 THEN (monthly.revenue - earlier.revenue) / earlier.revenue
    END AS growth
FROM monthly
LEFT JOIN monthly AS earlier
    ON earlier.store_location = monthly.store_location
    AND earlier.purchase_month = monthly.purchase_month - INTERVAL 1 MONTH
