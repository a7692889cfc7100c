WITH accepted AS (
    SELECT DISTINCT *, (epoch_us(msg_time) - epoch_us(purchase_date)) / 3600e6 AS hours_late
    FROM ${purchase_records}
    WHERE purchase_id IS NOT NULL
)
SELECT
    timezone('UTC', msg_time)::DATE AS sent_day,
    CASE
        WHEN hours_late IS NULL THEN 'unknown'
        WHEN hours_late < 0 THEN 'future'
        WHEN hours_late < 1 THEN 'hour'
        WHEN hours_late < 24 THEN 'day'
        WHEN hours_late < 24 * 7 THEN 'week'
        WHEN hours_late < 24 * 30 THEN 'month'
        ELSE 'older'
    END AS lag_band,
    count(*) AS messages,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount,
    count(DISTINCT timezone('UTC', purchase_date)::DATE) AS days_touched
FROM accepted
GROUP BY ALL
