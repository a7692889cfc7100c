SELECT
    count(*) AS total_purchases,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS total_revenue,
    (round(total_revenue * 100 / nullif(count(*), 0)) / 100)::DECIMAL(10, 2) AS average_order_value
FROM stored_purchases
