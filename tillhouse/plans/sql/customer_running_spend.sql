SELECT
    customer_id, purchase_id, purchase_date,
    row_number() OVER timeline AS purchase_no,
    (sum(amount) OVER timeline)::DECIMAL(20, 2) AS running_spend,
    (epoch_us(purchase_date) - lag(epoch_us(purchase_date)) OVER timeline) // 1000000
        AS seconds_since_previous
FROM ${dated_purchases}
WHERE purchase_date IS NOT NULL
WINDOW timeline AS (PARTITION BY customer_id ORDER BY purchase_date, purchase_id)
