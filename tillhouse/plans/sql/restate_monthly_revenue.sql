WITH versions AS (
    SELECT 'old' AS version, * FROM stored_purchases
    UNION ALL BY NAME
    SELECT 'new' AS version, * FROM ${merged_purchases}
),
booked AS (
    SELECT *, date_trunc('month', purchase_date AT TIME ZONE 'UTC')::DATE AS purchase_month
    FROM versions
),
placed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY customer_id, purchase_id) = 2 AS was_stored,
        count(*) OVER (PARTITION BY customer_id, purchase_id, purchase_month, product_category) = 2
            AS stayed
    FROM booked
),
totals AS (
    SELECT
        purchase_month,
        product_category,
        sum(total_amount) FILTER (version = 'old') AS reported,
        sum(total_amount) FILTER (NOT was_stored) AS added,
        sum(total_amount) FILTER (version = 'new' AND was_stored AND NOT stayed) AS moved_in,
        sum(total_amount) FILTER (version = 'old' AND NOT stayed) AS moved_out,
        sum(if(version = 'new', total_amount, -total_amount)) FILTER (stayed) AS corrected,
        sum(total_amount) FILTER (version = 'new') AS restated
    FROM placed
    GROUP BY ALL
)
SELECT
    purchase_month,
    product_category,
    coalesce(reported, 0)::DECIMAL(20, 2) AS reported,
    coalesce(added, 0)::DECIMAL(20, 2) AS added,
    coalesce(moved_in, 0)::DECIMAL(20, 2) AS moved_in,
    coalesce(moved_out, 0)::DECIMAL(20, 2) AS moved_out,
    coalesce(corrected, 0)::DECIMAL(20, 2) AS corrected,
    coalesce(restated, 0)::DECIMAL(20, 2) AS restated
FROM totals
