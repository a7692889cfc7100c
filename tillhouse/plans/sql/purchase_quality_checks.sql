WITH sales AS (
    SELECT
        *,
        product_price::DECIMAL(24, 2) * quantity AS subtotal,
        list_count([UNPACK(COLUMNS(*)::VARCHAR)]) < 13 AS missing_value
    FROM stored_purchases
),
verdicts AS (
    SELECT
        customer_id,
        purchase_id,
        missing_value,
        customer_id NOT IN (SELECT customer_id FROM stored_customers) AS unknown_customer,
        product_category IS NOT NULL AND min_price IS NULL AS unknown_category,
        product_price NOT BETWEEN min_price AND max_price AS bad_price,
        quantity NOT BETWEEN 1 AND 10 AS bad_quantity,
        discount_amount <> 0
            AND discount_amount NOT BETWEEN subtotal * 0.05 - 0.01 AND subtotal * 0.25 + 0.01
            AS bad_discount,
        abs(tax_amount - (subtotal - discount_amount) * 0.08) > 0.01 AS bad_tax,
        abs(total_amount - (subtotal - discount_amount + tax_amount)) > 0.01 AS bad_total,
        epoch_us(created_at) - epoch_us(purchase_date) NOT BETWEEN 0 AND 3600e6 AS bad_created_at
    FROM sales
    LEFT JOIN category_rules USING (product_category)
)
SELECT customer_id, purchase_id, rule_name
FROM (
    UNPIVOT verdicts ON COLUMNS(* EXCLUDE (customer_id, purchase_id))
    INTO NAME rule_name VALUE broken
)
WHERE broken
