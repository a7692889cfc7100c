WITH states AS (
    SELECT *, 'message' AS origin
    FROM ${customer_records}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, msg_time ORDER BY msg_partition DESC, msg_offset DESC
    )
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin, TIMESTAMPTZ '0001-01-01 00:00:00Z' AS msg_time
    FROM stored_customers
)
SELECT
    sale.customer_id, sale.purchase_id, sale.msg_time AS sent_at, sale.total_amount,
    states.city, states.state, coalesce(origin, 'none') AS matched_from
FROM ${latest_purchases} AS sale
ASOF LEFT JOIN states ON states.customer_id = sale.customer_id AND states.msg_time <= sale.msg_time
