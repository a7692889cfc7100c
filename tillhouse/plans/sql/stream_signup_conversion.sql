WITH signups AS (
    SELECT customer_id, min(msg_time) AS signed_up_at
    FROM ${customer_records} ANTI JOIN stored_customers USING (customer_id)
    WHERE customer_id <> ''
    GROUP BY customer_id
)
SELECT
    signups.customer_id,
    signed_up_at,
    count(DISTINCT purchase_id) AS purchases_24h,
    min(msg_time) AS first_purchase_at
FROM signups
LEFT JOIN ${purchase_writes} AS sale
    ON sale.customer_id = signups.customer_id
    AND msg_time >= signed_up_at AND msg_time < signed_up_at + INTERVAL 24 HOURS
GROUP BY ALL
