SELECT row_number() OVER (ORDER BY revenue DESC, product_category NULLS LAST)::INTEGER AS rank_no, *
FROM (
    SELECT product_category, count(*) AS purchases, sum(amount)::DECIMAL(20, 2) AS revenue
    FROM ${dated_purchases}
    WHERE customer_id <> '' AND purchase_id <> ''
    GROUP BY ALL
)
