SELECT payment_method, count(*) AS purchases FROM stored_purchases GROUP BY payment_method
