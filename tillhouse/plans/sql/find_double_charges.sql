WITH paired AS (
    SELECT
        customer_id, purchase_id, purchase_date, total_amount,
        lag(purchase_id) OVER same_sale AS previous_purchase_id,
        epoch_us(purchase_date) - lag(epoch_us(purchase_date)) OVER same_sale AS gap
    FROM stored_purchases
    WHERE product_name IS NOT NULL AND store_location IS NOT NULL
        AND total_amount IS NOT NULL AND purchase_date IS NOT NULL
    WINDOW same_sale AS (
        PARTITION BY customer_id, product_name, store_location, total_amount
        ORDER BY purchase_date, purchase_id
    )
)
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds FROM paired WHERE gap <= 60000000
