WITH sales AS (SELECT *, msg_time AS last_updated FROM ${latest_purchases})
SELECT * FROM ${summary_of_sales}
