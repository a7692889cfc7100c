WITH paying AS (
    SELECT customer_id, sum(total_amount)::DECIMAL(20, 2) AS spend
    FROM stored_purchases
    GROUP BY customer_id
    HAVING spend > 0
)
SELECT
    customer_id,
    row_number() OVER largest_first AS rank_no,
    spend,
    (sum(spend) OVER largest_first)::DECIMAL(20, 2) AS cumulative_spend,
    cumulative_spend / sum(spend) OVER () AS cumulative_share
FROM paying
WINDOW largest_first AS (ORDER BY spend DESC, customer_id)
