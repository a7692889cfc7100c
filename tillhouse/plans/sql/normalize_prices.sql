-- Prices are counted in ten-thousandths, so that ties are found in whole numbers.
WITH ranged AS (
    SELECT
        line_id, product_category, raw_price,
        coalesce(min_price, 10) AS low,
        coalesce(max_price, 100) AS high,
        (least(greatest(raw_price, low), high) * 10000)::BIGINT AS units,
        CASE WHEN units < 100000 THEN 100 WHEN units < 1000000 THEN 5000 ELSE 10000 END AS step,
        units // step AS below,
        2 * (units % step) + below % 2 > step AS goes_up
    FROM order_lines
    LEFT JOIN category_rules USING (product_category)
)
SELECT
    line_id, product_category, raw_price,
    CASE
        WHEN raw_price IS NOT NULL THEN ((below + goes_up::INTEGER) * step * 0.0001)::DECIMAL(10, 2)
    END AS product_price,
    raw_price NOT BETWEEN low AND high AS clamped
FROM ranged
