SELECT
    customer_id,
    to_timestamp(300 * (epoch_ms(msg_time) // 300000 - steps_back)) AS window_start,
    count(DISTINCT purchase_id) AS purchases,
    count(DISTINCT store_location) AS stores
FROM (SELECT *, unnest([0, 1]) AS steps_back FROM ${purchase_writes})
GROUP BY ALL
HAVING purchases >= 5
