SELECT row_number() OVER (ORDER BY customers DESC, city NULLS LAST)::INTEGER AS rank_no, *
FROM (SELECT city, count(*) AS customers FROM stored_customers GROUP BY city)
QUALIFY rank_no <= 10
