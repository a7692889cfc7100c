WITH buyers AS (
    SELECT
        customer_id,
        (DATE '2025-01-01' - max(purchase_day))::INTEGER AS recency_days,
        count(*) AS purchases,
        sum(amount)::DECIMAL(20, 2) AS spend,
        count(*) OVER () AS everyone
    FROM ${dated_purchases}
    WHERE purchase_day < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (everyone),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // everyone)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // everyone)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // everyone)::INTEGER AS monetary_score
FROM buyers
