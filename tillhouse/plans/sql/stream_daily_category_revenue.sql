SELECT
    timezone('UTC', purchase_date)::DATE AS purchase_day,
    product_category,
    count(*) AS purchases,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM ${latest_purchases}
GROUP BY ALL
