SELECT product_category, count(*) AS purchases, sum(amount)::DECIMAL(20, 2) AS revenue
FROM ${dated_purchases}
GROUP BY ALL
