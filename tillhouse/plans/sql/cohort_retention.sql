WITH sales AS (
    SELECT *, min(purchase_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${dated_purchases}
    WHERE purchase_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(amount)::DECIMAL(20, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
