WITH pauses AS (
    SELECT
        customer_id, purchase_id, msg_time,
        msg_time > INTERVAL 30 MINUTES
            + lag(msg_time) OVER (PARTITION BY customer_id ORDER BY msg_time) AS opens
    FROM ${purchase_writes}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY msg_time) AS visit
    FROM pauses
)
SELECT
    customer_id,
    min(msg_time) AS session_start,
    max(msg_time) AS session_end,
    count(*) AS messages,
    count(DISTINCT purchase_id) AS purchases
FROM numbered
GROUP BY customer_id, visit
