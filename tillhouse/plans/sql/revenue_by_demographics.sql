SELECT
    buyer.customer_id IS NOT NULL AS known_customer,
    state,
    gender,
    CASE
        WHEN date_of_birth IS NULL THEN 'unknown'
        WHEN date_of_birth > DATE '2007-01-01' THEN 'under_18'
        WHEN date_of_birth > DATE '1995-01-01' THEN '18_29'
        WHEN date_of_birth > DATE '1980-01-01' THEN '30_44'
        WHEN date_of_birth > DATE '1965-01-01' THEN '45_59'
        WHEN date_of_birth > DATE '1944-01-01' THEN '60_80'
        ELSE 'over_80'
    END AS age_band,
    count(DISTINCT sale.customer_id) AS buyers,
    count(*) AS purchases,
    sum(amount)::DECIMAL(20, 2) AS revenue,
    (round(revenue * 100 / purchases) / 100)::DECIMAL(10, 2) AS average_order_value
FROM ${dated_purchases} AS sale
LEFT JOIN stored_customers AS buyer ON buyer.customer_id = sale.customer_id
GROUP BY 1, 2, 3, 4
