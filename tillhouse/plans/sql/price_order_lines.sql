WITH exact AS (
    SELECT
        line_id,
        raw_price::DECIMAL(24, 4) * quantity AS gross,
        gross * coalesce(discount_rate, 0) AS rebate
    FROM order_lines
)
SELECT
    line_id,
    try_cast(round(gross, 2) AS DECIMAL(10, 2)) AS subtotal,
    try_cast(round(rebate, 2) AS DECIMAL(10, 2)) AS discount_amount,
    try_cast(round((gross - rebate) * 0.08, 2) AS DECIMAL(10, 2)) AS tax_amount,
    try_cast(round((gross - rebate) * 1.08, 2) AS DECIMAL(10, 2)) AS total_amount
FROM exact
