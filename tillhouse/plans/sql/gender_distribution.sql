SELECT gender, count(*) AS customers FROM stored_customers GROUP BY gender
