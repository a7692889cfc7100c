-- The stored purchases with their UTC day and month, and an amount that is never null.
SELECT
    *,
    timezone('UTC', purchase_date)::DATE AS purchase_day,
    date_trunc('month', purchase_day)::DATE AS purchase_month,
    coalesce(total_amount, 0) AS amount
FROM stored_purchases
