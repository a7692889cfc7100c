WITH held AS (
    SELECT table_name AS held_in, purchase_id, coalesce(total_amount, 0) AS amount
    FROM ${purchase_tables}
)
SELECT
    purchase_id,
    count(*) FILTER (held_in = 'purchases') AS main_rows,
    count(*) FILTER (held_in = 'purchases_by_date') AS date_rows,
    count(*) FILTER (held_in = 'purchases_by_category') AS category_rows,
    sum(if(held_in = 'purchases', amount, 0))::DECIMAL(20, 2) AS main_amount,
    sum(if(held_in = 'purchases_by_date', amount, 0))::DECIMAL(20, 2) AS date_amount,
    sum(if(held_in = 'purchases_by_category', amount, 0))::DECIMAL(20, 2) AS category_amount
FROM held
GROUP BY purchase_id
HAVING main_rows <> 1 OR date_rows <> 1 OR category_rows <> 1
    OR main_amount <> date_amount OR main_amount <> category_amount
