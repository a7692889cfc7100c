SELECT row_number() OVER (ORDER BY customers DESC, state NULLS LAST)::INTEGER AS rank_no, *
FROM (SELECT state, count(*) AS customers FROM stored_customers GROUP BY state)
QUALIFY rank_no <= 10
