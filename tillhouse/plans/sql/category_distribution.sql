SELECT product_category, count(*) AS purchases FROM stored_purchases GROUP BY product_category
